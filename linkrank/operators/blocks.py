"""Sums along the links of a graph, many steps in a row, on blocks of arrays.

A step that joins a value per vertex to every link and groups the products by
target spends most of its time on hashing and sorting ids that are the same in
every step. Here ids are looked up once. They are dealt to blocks by their hash,
and a vertex is a position in its block. The links that leave a block are kept
as arrays of positions, one row per block they lead to.

In a step each block adds up what its links bring to each target and sends only
these sums, in an order that the receiving block knows. A heavily cited vertex
thus receives one number per block. Instead of sums, a step can send the least
value. The links of a block that has far more than
others, because a source in it has very many, are split into pieces.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Links per block: larger blocks send fewer sums and need more memory.
BLOCK_LINKS = 8_000_000
# Links for which another task is worth its start.
LEAST_LINKS = 100_000
IDS, FIXED, BEFORE, SHARES = -1, -2, -3, -4

STATE = "block int, values binary, stats array<double>"
STATE_ARROW = pa.schema([("block", pa.int32()), ("values", pa.binary()), ("stats", pa.list_(pa.float64()))])
CELLS = "piece int, block int, sources binary, starts binary, weights binary, targets binary"
CELLS_ARROW = pa.schema([("piece", pa.int32()), ("block", pa.int32()), *[(name, pa.binary()) for name in ("sources", "starts", "weights", "targets")]])
ROUTES = "block int, piece int, content binary"
ROUTES_ARROW = pa.schema([("block", pa.int32()), ("piece", pa.int32()), ("content", pa.binary())])


def _read(table: pa.Table, column: str, row: int, dtype) -> np.ndarray:
    return np.frombuffer(table[column][row].as_buffer(), dtype)


def _known(routes: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    """The ids of a block and their fixed numbers."""
    places = {piece: row for row, piece in enumerate(routes["piece"].to_pylist()) if piece in (IDS, FIXED)}
    ids = _read(routes, "content", places[IDS], np.int64)
    return ids, _read(routes, "content", places[FIXED], np.float64).reshape(-1, len(ids)) if FIXED in places else None


def _spread_numbers(spark: SparkSession, count: int, parts: int) -> list[int]:
    """`count` numbers that fall evenly into `parts` partitions by their hash."""
    number = F.col("id").cast("int")
    seen: dict[int, int] = {}
    rows = spark.range(40 * count).select(number.alias("number")).select("number", F.pmod(F.hash("number"), F.lit(parts)).alias("part")).collect()
    order = []
    for row in rows:
        seen[row["part"]] = seen.get(row["part"], 0) + 1
        order.append((seen[row["part"]], row["number"]))
    return [number for _, number in sorted(order)[:count]]


def _split_links(links: pa.Table, ids: pa.Table) -> pa.Table:
    """The links of one piece as arrays, one row per block they lead to."""
    if not links.num_rows:
        return CELLS_ARROW.empty_table()
    piece = links["piece"][0].as_py()
    sources = np.searchsorted(_read(ids, "content", 0, np.int64), links["src"].to_numpy()).astype(np.int32)
    targets, blocks = (links[name].to_numpy() for name in ("dst", "target_block"))
    order = np.lexsort((targets, blocks))
    sources, targets, blocks = sources[order], targets[order], blocks[order]
    weights = links["weight"].to_numpy()[order] if "weight" in links.column_names else np.empty(0)
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
    rows = []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        part = targets[start:end]
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))).astype(np.int32)
        arrays = sources[start:end], starts, weights[start:end], part[starts]
        rows.append((piece, int(blocks[start]), *[a.tobytes() for a in arrays]))
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), CELLS_ARROW)], schema=CELLS_ARROW)


def _find_targets(cells: pa.Table, ids: pa.Table) -> pa.Table:
    """The positions, in their block, of the targets that each piece sends to."""
    known = _read(ids, "content", 0, np.int64)
    content = [np.searchsorted(known, _read(cells, "targets", row, np.int64)).astype(np.int32).tobytes() for row in range(cells.num_rows)]
    return pa.table([cells["block"], cells["piece"], pa.array(content, pa.binary())], schema=ROUTES_ARROW)


@dataclass
class LinkBlocks:
    """Links laid out for `step`. `ids` has the sorted ids of each block, `cells`
    the links of each piece, `routes` where its sums belong. `pieces` lists the
    pieces of each block, the first of which has the block's own number."""

    pieces: list[list[int]]
    ids: DataFrame
    cells: DataFrame
    routes: DataFrame

    def release(self) -> None:
        for df in (self.ids, self.cells, self.routes):
            df.unpersist()

    def vectors(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The values of `rows` (`id`, `*columns`), which must have every id once,
        as the state that `step` takes."""
        packed = _packed(rows.select("id", *columns), self.pieces, columns, 0)
        return packed.select("block", F.col("content").alias("values"), F.array().cast("array<double>").alias("stats"))

    def fill(self, values: Callable) -> DataFrame:
        """The state with `values(ids, fixed)`, one row per column, in each block."""

        def make(routes: pa.Table) -> pa.Table:
            ids, fixed = _known(routes)
            content = np.ascontiguousarray(values(ids, fixed), np.float64).tobytes()
            return pa.table([pa.array([x], field.type) for x, field in zip((routes["block"][0].as_py(), content, []), STATE_ARROW)], schema=STATE_ARROW)

        return self.routes.where(F.col("piece").isin(IDS, FIXED)).groupBy("block").applyInArrow(make, STATE)

    def step(self, state: DataFrame, update: Callable, columns: int = 1, scale: float = 1.0, before: bool = False, least: bool = False) -> DataFrame:
        """The next state: `update(sums, ids, fixed, before)` of each block.

        `sums` has a row for each of the `columns` values of the state, with the
        sum over all links to a vertex of the source's value, times `scale`, times
        the source's share and the link's weight if they have any. A value that is
        NaN adds nothing. `update` returns the new values and a list of figures
        about them. `before` also gives it the values before the step. With `least`
        the least of these products takes the place of the sum, infinity if there
        is none."""
        combine, nothing = (np.minimum, np.inf) if least else (np.add, 0.0)
        crowded = {pieces[0]: pieces for pieces in self.pieces if len(pieces) > 1}
        piece = F.array("block")
        for block, pieces in crowded.items():
            piece = F.when(F.col("block") == block, F.array(*map(F.lit, pieces))).otherwise(piece)
        placed = state.select(F.explode(piece).alias("piece") if crowded else F.col("block").alias("piece"), "block", "values")

        def send(values: pa.Table, cells: pa.Table) -> pa.Table:
            if not values.num_rows:
                return ROUTES_ARROW.empty_table()
            own, piece = values["block"][0].as_py(), values["piece"][0].as_py()
            now = _read(values, "values", 0, np.float64).reshape(columns, -1) * scale
            sent = [(own, BEFORE, now.tobytes())] if before and own == piece else []
            now = np.where(np.isnan(now), nothing, now)
            blocks = cells["block"].to_pylist()
            if SHARES in blocks:
                now = now * _read(cells, "sources", blocks.index(SHARES), np.float64)
            for row, block in enumerate(blocks):
                if block == SHARES:
                    continue
                sources, starts = _read(cells, "sources", row, np.int32), _read(cells, "starts", row, np.int32)
                weights = _read(cells, "weights", row, np.float64)
                brought = (value[sources] * weights if len(weights) else value[sources] for value in now)
                sent.append((block, piece, np.concatenate([combine.reduceat(b, starts) for b in brought]).tobytes()))
            return pa.table([pa.array([r[i] for r in sent], field.type) for i, field in enumerate(ROUTES_ARROW)], schema=ROUTES_ARROW)

        def receive(sums: pa.Table, routes: pa.Table) -> pa.Table:
            places = {piece: row for row, piece in enumerate(routes["piece"].to_pylist())}
            ids, fixed = _known(routes)
            total, old = np.full((columns, len(ids)), nothing), None
            # In a fixed order, so that reruns add up to the same bits.
            for piece, row in sorted((piece, row) for row, piece in enumerate(sums["piece"].to_pylist())):
                values = _read(sums, "content", row, np.float64).reshape(columns, -1)
                if piece == BEFORE:
                    old = values
                else:
                    targets = _read(routes, "content", places[piece], np.int32)
                    total[:, targets] = combine(total[:, targets], values)
            new, stats = update(total, ids, fixed, old)
            return pa.table([pa.array([x], field.type) for x, field in zip((routes["block"][0].as_py(), np.ascontiguousarray(new).tobytes(), stats), STATE_ARROW)], schema=STATE_ARROW)

        cells = self.cells.select("piece", "block", "sources", "starts", "weights")
        sent = placed.groupBy("piece").cogroup(cells.groupBy("piece")).applyInArrow(send, ROUTES)
        return sent.groupBy("block").cogroup(self.routes.groupBy("block")).applyInArrow(receive, STATE)

    def rows(self, state: DataFrame, columns: Sequence[str]) -> DataFrame:
        """(`id`, `*columns`) of every vertex, null where a value is NaN."""
        return self.gather([state], columns, lambda values, ids, fixed: values[0])

    def gather(self, states: Sequence[DataFrame], columns: Sequence[str], finish: Callable) -> DataFrame:
        """(`id`, `*columns`) of every vertex, null where a value is NaN.

        `finish(values, ids, fixed)` makes the columns of a block from its values in
        each of `states`."""
        names = list(columns)

        def unpack(values: pa.Table, routes: pa.Table) -> pa.Table:
            ids, fixed = _known(routes)
            found = [_read(values, "values", row, np.float64).reshape(-1, len(ids)) for row in np.argsort(values["number"].to_numpy())]
            return pa.table([pa.array(ids), *[pa.array(column, from_pandas=True) for column in finish(found, ids, fixed)]], names=["id", *names])

        schema = ", ".join(["id long", *[f"{name} double" for name in names]])
        numbered = reduce(DataFrame.unionByName, [state.select("block", F.lit(i).alias("number"), "values") for i, state in enumerate(states)])
        own = self.routes.where(F.col("piece").isin(IDS, FIXED))
        return numbered.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(unpack, schema)


def _block(column: str, pieces: list[list[int]]) -> Column:
    return F.get(F.lit([p[0] for p in pieces]), F.pmod(F.xxhash64(column), F.lit(len(pieces))).cast("int"))


def _packed(rows: DataFrame, pieces: list[list[int]], columns: Sequence[str], kind: int) -> DataFrame:
    """The ids of each block, or the values in `columns`, in the order of ids."""
    names = list(columns)

    def pack(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        order = np.argsort(ids)
        values = np.concatenate([rows[name].to_numpy()[order] for name in names]) if names else ids[order]
        return pa.table([pa.array([x], field.type) for x, field in zip((rows["block"][0].as_py(), kind, values.tobytes()), ROUTES_ARROW)], schema=ROUTES_ARROW)

    typed = rows.select(_block("id", pieces).alias("block"), F.col("id").cast("long").alias("id"), *[F.col(name).cast("double").alias(name) for name in names])
    return typed.groupBy("block").applyInArrow(pack, ROUTES)


def lay_out_links(
    ids: DataFrame, links: DataFrame, fixed: DataFrame | None = None, block_links: int = BLOCK_LINKS, shares: DataFrame | None = None
) -> LinkBlocks:
    """Lay out `links` (`src`, `dst` and, if they differ, `weight`) between the
    distinct ids of `ids`, which must hold both ends of every link. Repeated links
    count each time.

    `fixed` (`id`, further columns) has numbers for every id that each step's
    `update` needs. `shares` (`id`, `share`) has for every id the factor of what it
    sends along each of its links."""
    spark = ids.sparkSession
    total = links.count()
    cores = spark.sparkContext.defaultParallelism
    count = max(min(cores, math.ceil(total / LEAST_LINKS)), math.ceil(total / block_links), 1)
    numbers = _spread_numbers(spark, 2 * count + 1, count)
    pieces = [[number] for number in numbers[:count]]
    # Blocks are alike but for sources with very many links.
    limit = max(2 * total / count, 1)
    sizes = links.groupBy(_block("src", pieces).alias("block")).count().where(F.col("count") > limit).collect()
    spare = iter(numbers[count:])
    for row in sizes:
        own = next(p for p in pieces if p[0] == row["block"])
        own += [next(spare) for _ in range(math.ceil(row["count"] * count / total) - 1)]

    known = _packed(ids.select("id"), pieces, (), IDS).persist(StorageLevel.MEMORY_AND_DISK)
    piece, held = F.col("block"), F.array(F.col("block"))
    for p in pieces:
        if len(p) > 1:
            choice = F.get(F.lit(p), F.pmod(F.xxhash64("dst"), F.lit(len(p))).cast("int"))
            piece = F.when(F.col("block") == p[0], choice).otherwise(piece)
            held = F.when(F.col("block") == p[0], F.lit(p)).otherwise(held)
    placed = links.select(_block("src", pieces).alias("block"), _block("dst", pieces).alias("target_block"), *links.columns).select(
        piece.alias("piece"), "target_block", *links.columns
    )
    cells = placed.repartition(count, "piece").groupBy("piece").cogroup(known.select(F.explode(held).alias("piece"), "content").groupBy("piece")).applyInArrow(_split_links, CELLS)
    if shares is not None:
        factors = _packed(shares, pieces, [c for c in shares.columns if c != "id"], SHARES)
        none = F.lit(b"")
        cells = cells.unionByName(
            factors.select(F.explode(held).alias("piece"), F.lit(SHARES).alias("block"), F.col("content").alias("sources"), none.alias("starts"), none.alias("weights"), none.alias("targets"))
        )
    cells = cells.repartition(count, "piece").sortWithinPartitions("piece").persist(StorageLevel.MEMORY_AND_DISK)
    targets = cells.where(F.col("block") != SHARES).select("block", "piece", "targets")
    routes = targets.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_find_targets, ROUTES).unionByName(known)
    if fixed is not None:
        routes = routes.unionByName(_packed(fixed, pieces, [c for c in fixed.columns if c != "id"], FIXED))
    routes = routes.repartition(count, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)
    # Made now, so that each step finds them in place.
    routes.count()
    return LinkBlocks(pieces, known, cells, routes)
