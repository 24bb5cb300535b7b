"""Joining values of groups back to the rows of those groups when one group
may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 100_000


def join_group_values(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Inner join of `rows` with `groups` (one row per key) on `keys`.

    `size` names the column of `groups` that counts the rows of each key. A
    key with more than an even share per partition (and `min_hot_rows`) is
    hot. There are fewer hot keys than partitions, so their values are
    broadcast and their rows stay where they are; all other rows join through
    an ordinary shuffle. The result is that of a plain join. Null keys join
    with nothing.
    """
    k = list(keys)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = groups.agg(F.greatest(F.sum(size) / F.lit(parts), F.lit(float(min_hot_rows)))).scalar()
    hot = groups.where(F.col(size) > share)
    rest = groups.where(F.col(size) <= share)
    hot_rows = rows.join(F.broadcast(hot), k)
    other_rows = rows.join(F.broadcast(hot.select(*k)), k, "left_anti").join(rest, k)
    return hot_rows.unionByName(other_rows)
