"""Works that are held under several article ids, such as a preprint and its
published version, united by their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.operators.skew import MIN_HOT_ROWS, join_group_values


def title_key(title: Column) -> Column:
    """A title in lower case with only its letters, combining marks and decimal
    digits. Accents count. The small sigma at the end of a word is read as any
    other sigma, because which one a capital becomes depends on the spaces."""
    kept = F.regexp_replace(title, r"[^\p{L}\p{M}\p{Nd}]", "")
    return F.translate(F.lower(kept), "ς", "σ")


def works_of_articles(articles: DataFrame, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """(`article_id`, `work_id`) for every id of `articles` (`article_id`, `title`).

    Ids whose records share a title key are one work, also through chains: an
    id with several records can have several keys. A work has the id of its
    least article. Null titles and titles without letters and digits unite
    nothing. Each id is tied to the least id of its key, not to all others, so a
    title that very many articles share gives one link for each."""
    keyed = articles.select("article_id", title_key(F.col("title")).alias("key")).where("key != ''").distinct()
    shared = keyed.groupBy("key").agg(F.min("article_id").alias("first_id"), F.count("*").alias("ids")).where("ids > 1")
    found = connected_components(join_group_values(keyed, shared, ["key"], "ids", min_hot_rows), "article_id", "first_id")
    return (
        articles.select("article_id")
        .distinct()
        .join(found.withColumnRenamed("id", "article_id"), "article_id", "left")
        .select("article_id", F.coalesce("component", "article_id").alias("work_id"))
    )


def describe_works(articles: DataFrame, works: DataFrame) -> DataFrame:
    """(`id`, `label`, `articles`) per work of the map `works`: its greatest
    non-null title and its number of distinct article ids."""
    titles = articles.groupBy("article_id").agg(F.max("title").alias("title"))
    return titles.join(works, "article_id").groupBy(F.col("work_id").alias("id")).agg(
        F.max("title").alias("label"), F.count("*").alias("articles")
    )


def cite_works(citations: DataFrame, works: DataFrame, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """`citations` (`src`, `dst`) with each end that the map `works` knows moved
    to its work. All rows stay, also those that now lead from a work to itself."""
    rows = citations.select("src", "dst")
    for end in ("src", "dst"):
        ends = rows.groupBy(end).agg(F.count("*").alias("rows"))
        known = works.select(F.col("article_id").alias(end), "work_id")
        ends = ends.join(known, end, "left").select(end, F.coalesce("work_id", end).alias("work"), "rows")
        moved = join_group_values(rows, ends, [end], "rows", min_hot_rows)
        rows = moved.withColumn(end, F.col("work")).select("src", "dst")
    return rows
