"""Continuous application of the article change feed.

Two tables under one folder make up the current articles: `base`, the table
that the feed started from, and `changes`, the deciding change per article id.
A batch adds only its own deciding changes, and readers apply them to the base.
A change never beats a later one, whatever its arrival order, and repeats change
nothing, so a replayed batch does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.articles import dedupe_articles, merge_winning_changes, winning_changes
from linkrank.sources.storage import is_committed, work_path
from linkrank.sources.tables import read_table, stream_table
from linkrank.streaming.citations import run_until_caught_up
from linkrank.streaming.increments import complete_folders, read_increments, write_increments


def latest_changes(winners: DataFrame) -> DataFrame:
    """Unite the deciding changes of several batches."""
    order = F.struct("changed_at", "is_delete", "title")
    return winners.groupBy("article_id").agg(F.max(order).alias("w")).select("article_id", "w.changed_at", "w.is_delete", "w.title")


def current_articles(spark: SparkSession, root: str) -> DataFrame:
    """(`article_id`, `title`) after all changes applied so far under `root`."""
    base = spark.read.parquet(f"{root}/base")
    if not complete_folders(spark, f"{root}/changes"):
        return base
    return merge_winning_changes(base, read_increments(spark, f"{root}/changes", latest_changes))


def apply_changes_stream(spark: SparkSession, articles: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Apply a streaming change feed to `articles`; returns the current table.
    With a `root` that is in use already, the table there goes on."""
    if not is_committed(spark, f"{root}/base"):
        dedupe_articles(articles).select("article_id", "title").write.mode("overwrite").parquet(f"{root}/base")
    writer = updates.writeStream.foreachBatch(write_increments(f"{root}/changes", winning_changes, latest_changes))
    run_until_caught_up(writer, f"{root}/checkpoint")
    return current_articles(spark, root)


def streaming_article_updates(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply the article change feed as a stream to the article table."""
    root = root or work_path(spark, "article-stream")
    articles = read_table(spark, data_dir, "articles").select("article_id", "title")
    updates = stream_table(spark, data_dir, "article_updates", max_files_per_trigger)
    updates = updates.select("article_id", "title", "change", "changed_at")
    return apply_changes_stream(spark, articles, updates, root)
