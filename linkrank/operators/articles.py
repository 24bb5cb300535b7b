"""Article records and their change feed, and citation rows collapsed to pairs.

Titles are compared byte for byte (binary, code-point order): case, blanks
and trailing periods all make titles different, and the greatest non-null
title is the deterministic choice among repeated records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT = "upsert"
DELETE = "delete"


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One row per article id: the greatest non-null title (null if all are
    null) and the number of records it had."""
    return articles.groupBy("article_id").agg(
        F.max("title").alias("title"), F.count("*").alias("records")
    )


def duplicate_article_ids(articles: DataFrame) -> DataFrame:
    """Ids with two or more records, their distinct non-null titles and the
    title chosen for them.

    Distinct titles are counted on (id, title) pairs collapsed by a first
    aggregation, so a heavily repeated id is never gathered in one task."""
    per_title = articles.groupBy("article_id", "title").agg(F.count("*").alias("n"))
    return (
        per_title.groupBy("article_id")
        .agg(
            F.sum("n").alias("records"),
            F.count("title").alias("distinct_titles"),
            F.max("title").alias("chosen_title"),
        )
        .where(F.col("records") >= 2)
        .select(
            "article_id",
            F.col("records").cast("bigint"),
            F.col("distinct_titles").cast("bigint"),
            "chosen_title",
        )
    )


def winning_changes(updates: DataFrame) -> DataFrame:
    """The change that decides each id: the latest `changed_at`; on equal
    times a delete beats an upsert, then the greatest title (nulls lowest).
    Exact repeats cannot change the winner. One row per id: (`article_id`,
    `changed_at`, `is_delete`, `title`)."""
    order = F.struct(
        F.col("changed_at"), (F.col("change") == DELETE).alias("is_delete"), F.col("title")
    )
    return updates.groupBy("article_id").agg(F.max(order).alias("w")).select(
        "article_id", "w.changed_at", "w.is_delete", "w.title"
    )


def merge_winning_changes(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply decided changes to a table of (`article_id`, `title`): a winning
    upsert sets the title (a null title stays null) and inserts new ids; a
    winning delete removes the id; other ids keep their row."""
    kept = current.join(winners.select("article_id"), "article_id", "left_anti")
    upserts = winners.where(~F.col("is_delete")).select("article_id", "title")
    return kept.select("article_id", "title").unionByName(upserts)


def apply_article_updates(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """The article table after the change feed: one row per remaining id with
    its title. Applying the same feed again changes nothing."""
    base = dedupe_articles(articles).select("article_id", "title")
    return merge_winning_changes(base, winning_changes(updates))


def citation_dedup(citations: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with their number of rows and the earliest
    non-null harvest time (null if all are null)."""
    return citations.groupBy("src", "dst").agg(
        F.count("*").alias("multiplicity"), F.min("harvested_at").alias("first_harvested")
    )


def parallel_citations(citations: DataFrame) -> DataFrame:
    """Pairs cited by two or more rows, with how many of those rows repeat an
    earlier row exactly (same pair and harvest time; null times compare
    equal)."""
    exact = citations.groupBy("src", "dst", "harvested_at").agg(F.count("*").alias("n"))
    return (
        exact.groupBy("src", "dst")
        .agg(F.sum("n").alias("rows"), F.count("*").alias("variants"))
        .where(F.col("rows") >= 2)
        .select(
            "src",
            "dst",
            F.col("rows").cast("bigint"),
            (F.col("rows") - F.col("variants")).cast("bigint").alias("exact_repeats"),
        )
    )


def self_citations(citations: DataFrame) -> DataFrame:
    """Ids that cite themselves: self-citation rows and all rows they cite."""
    return (
        citations.groupBy(F.col("src").alias("id"))
        .agg(
            F.count_if(F.col("src") == F.col("dst")).alias("rows"),
            F.count("*").alias("out_degree"),
        )
        .where(F.col("rows") > 0)
    )
