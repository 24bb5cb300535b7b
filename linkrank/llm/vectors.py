"""Preparing embedding tables for search and comparison."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", zeros: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """(`vec_id`, `vector`, `*keep`) of the rows whose vector can be compared.

    Null vectors, zero vectors (except with `zeros`), vectors with null or
    non-finite components and those whose length is not the table's most common
    one are left out."""
    vector = F.col(vector_column)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector"), *keep).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite)
    )
    if not zeros:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    width = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == F.lit(width if width is not None else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def larger_tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches of a task, joined until they have at least `rows` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
