"""Growing parts of a citation graph, each with the smaller ones inside it."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import ordered_positions
from linkrank.operators.skew import MIN_HOT_ROWS, join_group_values


def inner_citations(articles: DataFrame, citations: DataFrame, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """The rows of `citations` (`src`, `dst`) between ids that `articles` has,
    with the greater end as `last`. Repeated rows stay."""
    ids = articles.select("article_id").distinct()
    rows = citations.select("src", "dst")
    for end in ("src", "dst"):
        known = rows.groupBy(end).agg(F.count("*").alias("rows")).join(ids.withColumnRenamed("article_id", end), end)
        rows = join_group_values(rows, known, [end], "rows", min_hot_rows).select("src", "dst")
    return rows.withColumn("last", F.greatest("src", "dst"))


def last_ids(articles: DataFrame, inner: DataFrame, shares: Sequence[Fraction]) -> list[int | None]:
    """For each share the greatest id of `articles` up to which at most that
    share of the rows of `inner` lies; None if even the least id has more.

    The rows are numbered in order of `last`. The first one too many for a share
    bounds its ids from above."""
    total = inner.count()
    places = [total * share.numerator // share.denominator + 1 for share in shares]
    numbered = ordered_positions(inner.select("last"), [F.col("last").asc()])
    beyond = {row["position"]: row["last"] for row in numbered.where(F.col("position").isin(places)).collect()}
    bounds = [beyond.get(place) for place in places]
    fits = [F.lit(True) if bound is None else F.col("article_id") < bound for bound in bounds]
    return list(articles.agg(*[F.max(F.when(fit, F.col("article_id"))) for fit in fits]).first())
