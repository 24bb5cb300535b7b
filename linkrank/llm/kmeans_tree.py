"""Nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one
leaf. A query walks the tree best bin first: a priority queue always opens the
branch whose centre is nearest, so leaves come in the order of their promise.
How many leaves to visit is calibrated: some queries are compared with all
vectors, and visits are widened until enough of their true neighbours lie in
the visited leaves. A query whose leaves are nearly empty visits more of them.

Leaves grow with the sample, so that their number, and with it the number of
visits, doesn't. The vectors are stored in the order of their leaves. Queries
travel to them in groups of bounded size, and each task returns the best of all
the leaves that it holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.vectors import larger_tables, matrix, usable_vectors
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

QUERIES = 5_000
STEP_ROWS = 8_192
LEAVES = 40


@dataclass
class Node:
    """An inner node has the centres of its children; a leaf has a number."""

    centres: np.ndarray | None = None
    children: tuple[Node, ...] = ()
    leaf: int = -1


def _clusters(x: np.ndarray, k: int, rnd: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres and members of a short k-means run; empty clusters vanish."""
    centres = x[rnd.choice(len(x), k, replace=False)]
    for _ in range(8):
        nearest = np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)
        used = np.unique(nearest)
        centres = np.stack([x[nearest == c].mean(axis=0) for c in used])
    return centres, np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def fit_tree(x: np.ndarray, branching: int = 8, leaf_size: int = 60) -> tuple[Node, int]:
    """The root of a tree over the sample `x` and its number of leaves. Equal
    vectors can't be told apart, so a leaf of copies may be larger."""
    rnd, leaves = np.random.default_rng(3), 0

    def grow(rows: np.ndarray) -> Node:
        nonlocal leaves
        if len(rows) > leaf_size:
            centres, member = _clusters(rows, branching, rnd)
            filled = np.unique(member)
            if len(filled) > 1:
                return Node(centres[filled], tuple(grow(rows[member == c]) for c in filled))
        leaves += 1
        return Node(leaf=leaves - 1)

    return grow(x), leaves


def file_under_leaves(root: Node, x: np.ndarray) -> np.ndarray:
    """The leaf of each row: down the tree by the nearest centre."""
    out = np.empty(len(x), dtype=np.int32)
    todo = [(root, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if node.centres is None:
            out[rows] = node.leaf
        elif len(rows):
            nearest = np.argmin((node.centres**2).sum(1) - 2 * x[rows] @ node.centres.T, axis=1)
            todo += [(child, rows[nearest == c]) for c, child in enumerate(node.children)]
    return out


def best_leaves(root: Node, query: np.ndarray, visits: int, sizes: Mapping[int, int] | None = None, rows: int = 0) -> list[int]:
    """The first `visits` leaves of a best-bin-first walk. With the `sizes` of
    the leaves, the walk goes on until they hold at least `rows` rows."""
    queue, found, count, held = [(0.0, 0, root)], [], 0, 0
    while queue and (len(found) < visits or (sizes is not None and held < rows)):
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            found.append(node.leaf)
            held += sizes.get(node.leaf, 0) if sizes is not None else 0
            continue
        for distance, child in zip(((node.centres - query) ** 2).sum(axis=1).tolist(), node.children, strict=True):
            count += 1
            heapq.heappush(queue, (distance, count, child))
    return found


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query its `k` nearest rows other than itself by Euclidean distance,
    ties to the smaller id: query ids, row ids and distances."""
    out = []
    for query, own in zip(queries, query_ids, strict=True):
        distance = np.sqrt(((x - query) ** 2).sum(axis=1))
        distance[ids == own] = np.inf
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(x) > k else np.arange(len(x))
        near = near[distance[near] < np.inf]
        near = near[np.lexsort((ids[near], distance[near]))][:k]
        out.append((np.full(len(near), own), ids[near], distance[near]))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True)) if out else (np.empty(0, int), np.empty(0, int), np.empty(0))


def _calibrated_visits(vectors: DataFrame, root: Node, leaves: int, k: int, recall: float, probes: int) -> int:
    """The least number of leaves that hold `recall` of the true neighbours of
    up to `probes` vectors, which are compared with all rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(9))).limit(probes).collect()
    ids, queries = np.array([r["vec_id"] for r in rows]), np.array([r["vector"] for r in rows], dtype=float)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch.column(1)), batch.column(0).to_numpy()
            leaf = dict(zip(own.tolist(), file_under_leaves(root, x).tolist(), strict=True))
            query, row, distance = nearest_rows(queries, ids, x, own, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(row), pa.array(distance), pa.array([leaf[r] for r in row.tolist()], pa.int32())],
                names=["query_id", "vec_id", "score", "leaf"],
            )

    found = vectors.mapInArrow(exact, "query_id long, vec_id long, score double, leaf int")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").collect()
    place = {i: {leaf: n for n, leaf in enumerate(best_leaves(root, q, leaves), 1)} for i, q in zip(ids.tolist(), queries, strict=True)}
    needed = np.sort([place[r["query_id"]][r["leaf"]] for r in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else 1


def _best_in_leaves(queries: np.ndarray, ids: np.ndarray, visited: list[list[int]], leaves: int, k: int):
    """The task's `k` nearest rows of every query among the leaves it visits."""
    visits = np.zeros((len(ids), leaves), dtype=bool)
    for query, own in enumerate(visited):
        visits[query, own] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
        for table in larger_tables(batches, STEP_ROWS):
            leaf, row_ids, x = table["leaf"].to_numpy(), table["vec_id"].to_numpy(), matrix(table["vector"])
            found = [best]
            for own in np.unique(leaf):
                asked, rows = np.flatnonzero(visits[:, own]), np.flatnonzero(leaf == own)
                found.append(nearest_rows(queries[asked], ids[asked], x[rows], row_ids[rows], k))
            query, row, distance = (np.concatenate(part) for part in zip(*found, strict=True))
            order = np.lexsort((row, distance, query))
            query = query[order]
            order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
            best = tuple(np.concatenate(part)[order] for part in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(best[0], pa.int64()), pa.array(best[1], pa.int64()), pa.array(best[2])], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, max_sample: int = 40_000, probes: int = 200) -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`): the `k` nearest other rows of
    every row for which `is_query` (over `vec_id`) holds, by Euclidean distance
    in double precision, nearest first, ties to the smaller id.

    `table` has `vec_id` (unique) and `embedding`. Vectors that can't be
    compared (see `usable_vectors`) take no part. The tree is fitted on
    `max_sample` vectors at most and files all of them; `probes` queries at
    most calibrate the number of leaf visits to `recall`. A leaf of any size is
    spread over as many tasks as it fills."""
    spark = table.sparkSession
    path, schema = work_path(spark, "kmeans-tree"), "query_id long, rank int, vec_id long, score double"
    usable = usable_vectors(table)
    usable.write.parquet(f"{path}/vectors")
    vectors = spark.read.schema(usable.schema).parquet(f"{path}/vectors")
    count, queries_count = vectors.count(), vectors.where(is_query).count()
    if count < 2 or not queries_count:
        return spark.createDataFrame([], schema)
    part = int(1_000_000 * min(1.0, max_sample / count))
    sample = vectors.where((F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part) | (F.lit(count) < 1000)).select("vector").toArrow()
    root, leaves = fit_tree(matrix(sample["vector"]), leaf_size=max(60, len(sample) // LEAVES))
    visits = _calibrated_visits(vectors, root, leaves, k, recall, probes)

    def file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = file_under_leaves(root, matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], names=["leaf", "vec_id", "vector"])

    filed = vectors.mapInArrow(file_rows, f"leaf int, vec_id long, vector {dict(vectors.dtypes)['vector']}")
    filed.repartitionByRange("leaf", F.xxhash64("vec_id")).write.parquet(f"{path}/leaves")
    filed = spark.read.schema(filed.schema).parquet(f"{path}/leaves")
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # the tree is bounded
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    groups = -(-queries_count // QUERIES)
    spark.createDataFrame([], schema).write.parquet(f"{path}/found/group=0")
    for group in range(groups):
        asked = vectors.where(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)).toArrow()
        if len(asked):
            queries, ids = matrix(asked["vector"]), asked["vec_id"].to_numpy()
            visited = [best_leaves(root, q, visits, sizes, k + 1) for q in queries]
            (
                filed.mapInArrow(_best_in_leaves(queries, ids, visited, leaves, k), "query_id long, vec_id long, score double")
                .withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score")
                .write.parquet(f"{path}/found/group={group + 1}")
            )
    return spark.read.schema(schema).parquet(f"{path}/found").drop("group")


def neighbours_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth row of `embeddings`."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
