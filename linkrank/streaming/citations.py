"""Structured Streaming jobs over the citation feed.

Each job reads citation files as they land, keeps its progress in a
checkpoint folder (so a restart continues after the last committed batch),
and publishes its output as a Parquet table. `run_until_caught_up` processes
whatever is available and stops; on a live feed the same queries run with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import graph_from_tables
from linkrank.operators.pagerank import pagerank
from linkrank.sources.storage import is_committed, list_children, work_path
from linkrank.sources.tables import read_table, stream_table
from linkrank.streaming.increments import read_increments, write_increments


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream writer with its checkpoint, process every available
    input file, and wait for the query to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table published by batch."""
    versions = sorted(
        n for n in list_children(spark, path) if n.startswith("v=") and is_committed(spark, f"{path}/{n}")
    )
    if not versions:
        raise RuntimeError(f"nothing has been published under {path} yet")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def count_citations(citations: DataFrame) -> DataFrame:
    """Rows and latest harvest time per cited id."""
    return citations.groupBy("dst").agg(
        F.count("*").alias("citations"), F.max("harvested_at").alias("last_harvested")
    )


def add_counts(counts: DataFrame) -> DataFrame:
    """Unite the counts of several batches."""
    return counts.groupBy("dst").agg(F.sum("citations").alias("citations"), F.max("last_harvested").alias("last_harvested"))


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time
    zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def count_daily_citations(citations: DataFrame) -> DataFrame:
    """Rows per UTC harvest day and cited id."""
    return (
        citations.where(F.col("harvested_at").isNotNull())
        .groupBy(utc_day(F.col("harvested_at")).alias("day"), "dst")
        .agg(F.count("*").alias("rows"))
    )


def add_daily_counts(counts: DataFrame) -> DataFrame:
    """Unite the daily counts of several batches."""
    return counts.groupBy("day", "dst").agg(F.sum("rows").alias("rows"))


def streaming_citation_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep citation counts per cited id current over the citation stream;
    returns the current table. A batch writes the counts of its own rows, and
    `read_increments(spark, output, add_counts)` adds them up. Without
    `checkpoint` the stream's progress is kept beside the table, so a restart
    with the same `output` goes on there."""
    output = output or work_path(spark, "citation-counts")
    stream = stream_table(spark, data_dir, "citations", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_increments(output, count_citations, add_counts))
    run_until_caught_up(writer, checkpoint or f"{output.rstrip('/')}/_checkpoint")
    return read_increments(spark, output, add_counts)


def streaming_daily_citations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep daily citation counts per cited id current. A row counts in its own
    day however late it arrives, as batches only add to what is there."""
    output = output or work_path(spark, "daily-citations")
    stream = stream_table(spark, data_dir, "citations", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_increments(output, count_daily_citations, add_daily_counts))
    run_until_caught_up(writer, checkpoint or f"{output.rstrip('/')}/_checkpoint")
    return read_increments(spark, output, add_daily_counts)


def incremental_rank_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep standard corpus ranks current as citation files arrive.

    Every batch is added to an edge table under `root/edges` (one partition
    per batch, replaced if the batch is replayed after a failure), then the
    ranks are recomputed over the articles and every edge row received so
    far and published under `root/ranks/v=<batch id>`. Repeated rows stay
    parallel edges. Returns the ranks of the newest batch."""
    root = root or work_path(spark, "rank-refresh")
    edges_path = f"{root}/edges"
    ranks_path = f"{root}/ranks"
    articles = read_table(spark, data_dir, "articles").select("article_id", "title")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("src", "dst", F.lit(batch_id).alias("batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(edges_path)
        )
        edges = spark.read.parquet(edges_path).select("src", "dst")
        ranks = pagerank(graph_from_tables(articles, edges), "standard")
        ranks.write.mode("overwrite").parquet(f"{ranks_path}/v={batch_id:09d}")

    stream = stream_table(spark, data_dir, "citations", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(refresh), f"{root}/checkpoint")
    return read_latest(spark, ranks_path)
