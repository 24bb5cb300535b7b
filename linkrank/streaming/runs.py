"""Streaming ingest of run-log lines into a typed run table.

Each micro-batch of new log lines is parsed in the JVM; records go to
`records` and every other line to `quarantine`, both partitioned by batch.
The file source's checkpoint remembers which files were processed, and a
batch replayed after a failure replaces only its own partition, so a restart
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.runs_text import RUN_COLUMNS, parse_run_lines
from linkrank.sources.storage import path_exists, work_path
from linkrank.sources.tables import stream_table
from linkrank.streaming.citations import run_until_caught_up


def _write_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def ingest_run_lines(lines: DataFrame, root: str) -> None:
    """Run the ingest stream over `lines` (a streaming DataFrame of `file`,
    `line_no`, `value`) until it has caught up."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_run_lines(batch).persist()
        _write_partition(parsed.where("is_record").select("file", "line_no", *RUN_COLUMNS), batch_id, f"{root}/records")
        _write_partition(parsed.where(~F.col("is_record")).select("file", "line_no", "value"), batch_id, f"{root}/quarantine")
        parsed.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(ingest), f"{root}/checkpoint")


def streaming_run_log_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the run-log lines as a stream; returns the typed run table."""
    root = root or work_path(spark, "run-ingest")
    lines = stream_table(spark, data_dir, "run_log_lines", max_files_per_trigger)
    ingest_run_lines(lines.select("file", "line_no", "value"), root)
    if not path_exists(spark, f"{root}/records"):
        return spark.createDataFrame([], "file string, line_no int, algorithm string, seconds double, dataset string, workers string")
    return spark.read.parquet(f"{root}/records").select("file", "line_no", *RUN_COLUMNS)
