"""Tables that a stream keeps current by writing only what each batch adds.

Every batch writes one folder, `batches=<first>-<last>`, with the summary of its
own rows. Every tenth batch also takes in the nine folders before it, every
hundredth the last hundred batches, and so on. So a reader merges few folders,
and a row is written again only once per power of ten, however large the table.
A batch that is replayed after a failure writes the same folder again, from the
same earlier ones. Absorbed folders stay until they are cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.storage import is_committed, list_children

FOLD = 10


def complete_folders(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> list[str]:
    """Complete folders that hold each batch from `first` to `last` once; `last`
    is the newest one if None."""
    spans = []
    for name in list_children(spark, path):
        if name.startswith("batches="):
            begin, end = name.split("=")[1].split("-")
            spans.append((int(end), int(begin), name))
    chosen: list[str] = []
    for end, begin, name in sorted(spans, reverse=True):
        if begin >= first and (last is None or end <= last) and is_committed(spark, f"{path}/{name}"):
            chosen.append(f"{path}/{name}")
            last = begin - 1
    return chosen


def write_increments(path: str, summarize: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]):
    """A batch writer for `foreachBatch`. `summarize` turns a batch into rows of
    the table, and `merge` unites rows of several batches with equal keys; the
    order in which they are united must not matter."""

    def write(batch: DataFrame, batch_id: int) -> None:
        span = 1
        while (batch_id + 1) % (span * FOLD) == 0:
            span *= FOLD
        first = batch_id + 1 - span
        rows = summarize(batch)
        earlier = complete_folders(batch.sparkSession, path, first, batch_id - 1)
        if earlier:
            rows = merge(rows.unionByName(batch.sparkSession.read.parquet(*earlier)))
        rows.write.mode("overwrite").parquet(f"{path}/batches={first:09d}-{batch_id:09d}")

    return write


def read_increments(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table after the newest complete batch."""
    folders = complete_folders(spark, path)
    if not folders:
        raise RuntimeError(f"no batch has been written under {path} yet")
    return merge(spark.read.parquet(*folders))
