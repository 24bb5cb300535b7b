"""Orderings of rank tables: global positions, top-k and top-k per key.

Ties always break by the smaller id, so every ordering is total and
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.skew import join_group_values


def rank_order(score: str = "rank", id_col: str = "id") -> list[Column]:
    """Best first, ties by smaller id."""
    return [F.col(score).desc(), F.col(id_col).asc()]


def top_k(ranks: DataFrame, k: int = 3, score: str = "rank") -> DataFrame:
    """The k best rows with `position` 1..k (fewer if there are fewer rows).
    Planned as one take-ordered step: each task keeps its own k best."""
    top = ranks.orderBy(*rank_order(score)).limit(k)
    w = Window.orderBy(*rank_order(score))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *ranks.columns)


def top_k_per_key(ranks: DataFrame, keys: Sequence[str], k: int = 3, score: str = "rank") -> DataFrame:
    """The k best rows of every key with `position` 1..k.

    The `row_number() <= k` filter lets Spark insert a partial group limit
    before the shuffle, so each task forwards at most k rows per key and a
    large key never sorts all its rows in one task."""
    w = Window.partitionBy(*keys).orderBy(*rank_order(score))
    return (
        ranks.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select(*keys, "position", *[c for c in ranks.columns if c not in keys])
    )


def with_labels(top: DataFrame, labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach to each top row the label of that very id. `labels` holds
    (`*keys`, `id`, `label`) with possibly several rows per id; the greatest
    non-null one wins. Only the labels of the top ids are aggregated."""
    k = list(keys)
    wanted = top.select(*k, "id").distinct()
    chosen = labels.join(wanted, [*k, "id"], "left_semi").groupBy(*k, "id").agg(F.max("label").alias("label"))
    return top.join(chosen, [*k, "id"], "left")


def ordered_positions(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Every row with its 1-based `position` in the given total order (within
    each key).

    This is a distributed row numbering: a range-partitioned sort, then per
    task counts, then offsets added back. No task ever holds more than its
    own sorted range, unlike a window without partitioning. The sorted rows
    are checkpointed first so that both passes see the same partitions.
    """
    k = list(keys)
    sort_cols = [F.col(c).asc() for c in k] + list(order)
    sorted_rows = (
        df.orderBy(*sort_cols)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mono"), 33)
    # One row per (task, key) of the sort: the rows of a key are contiguous in
    # a task, so its first id there and the rows of earlier tasks give the offset.
    counts = sorted_rows.groupBy(part.alias("_part"), *k).agg(
        F.count("*").alias("_n"), F.min("_mono").alias("_first")
    )
    w = Window.partitionBy(*k).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *k, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Without keys the table has at most one row per task of the sort.
    small = F.broadcast(offsets) if not k else offsets
    return sorted_rows.withColumn("_part", part).join(small, ["_part", *k]).select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias(name),
    )


def sort_ranks(ranks: DataFrame, score: str = "rank") -> DataFrame:
    """All rows best first with consecutive `position` 1..n, ties by smaller id."""
    positioned = ordered_positions(ranks, rank_order(score))
    return positioned.select(F.col("position").cast("bigint"), *ranks.columns)


def average_positions(df: DataFrame, score: str, keys: Sequence[str] = (), name: str = "avg_position") -> DataFrame:
    """Ascending position of each row by `score` within its key, equal scores
    sharing the mean of their positions (the ranks of a Spearman correlation).

    Rows with equal scores can be a large share of all rows; the tie groups
    are summarized by a partially aggregated min/max and joined back without
    gathering a large one in one task."""
    k = list(keys)
    pos = ordered_positions(df, [F.col(score).asc(), F.col("id").asc()], k, "_pos")
    ties = pos.groupBy(*k, score).agg(((F.min("_pos") + F.max("_pos")) / 2.0).alias(name), F.count("*").alias("_ties"))
    return join_group_values(pos.drop("_pos"), ties, [*k, score], "_ties").drop("_ties")


def top_k_labeled(ranks: DataFrame, vertices: DataFrame, k: int = 3) -> DataFrame:
    """The k best ids with their positions and the title of each id itself:
    (`position`, `id`, `label`, `rank`)."""
    return with_labels(top_k(ranks, k), vertices).select("position", "id", "label", "rank")
