"""Near-duplicate embeddings from a neighbour graph (NN-descent).

Equal vectors count once. Every distinct vector starts with neighbours from
groups of vectors that lie on the same side of some random planes. Then the
neighbours of each vector are introduced to each other, and whoever finds a
nearer one keeps it.

The links of the threshold found so far form connected components. The next
round uses new planes and lists only neighbours from other components, so that
a vector with many near copies has room for a link that leads elsewhere. Rounds
go on until no link joins two components, the planes have brought nearly every
pair of the threshold's cosine together, and a sample of vectors, compared with
all others, has no link to another component either.

At last each component is compared in bounded blocks, which emit counts, not
pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.vectors import matrix, usable_vectors
from linkrank.operators.components import connected_components
from linkrank.operators.skew import join_group_values
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

BLOCK_ROWS = 1500
MOST_PLANES = 12
LINKS = "node long, other long, cosine double"


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = matrix(column)
    # Scaled first, so that squares of very large or small components are fine.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _table(node: np.ndarray, other: np.ndarray, cosine: np.ndarray) -> pa.Table:
    return pa.table({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs among the true cells of a symmetric matrix that connect all
    that the matrix connects, less than one per row."""
    fresh = linked.any(axis=1)
    rows, parents = [np.empty(0, int)], [np.empty(0, int)]
    for root in np.flatnonzero(fresh):
        edge = np.array([root]) if fresh[root] else np.empty(0, int)
        fresh[root] = False
        while len(edge):
            reached = linked[edge] & fresh
            found = np.flatnonzero(reached.any(axis=0))
            rows.append(found)
            parents.append(edge[reached[:, found].argmax(axis=0)])
            fresh[found] = False
            edge = found
    return np.concatenate(rows), np.concatenate(parents)


def _best_in_block(k: int, least: float):
    """Each vector's `k` nearest of other components within one block, and as
    bridges enough links to connect all that the block's links connect."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        ids, own, x = block["node"].to_numpy(), block["own"].to_numpy(), _unit(block["vector"])
        cosine = x @ x.T
        cosine[own[:, None] == own[None, :]] = -2
        linked = cosine >= least
        a, b = _forest(linked | linked.T)
        bridges = _table(ids[a], ids[b], np.maximum(cosine[a, b], cosine[b, a])).append_column("bridge", pa.array([True] * len(a), pa.bool_()))
        keep = min(k, len(ids) - 1)
        if keep < 1:
            return bridges
        near = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
        best = _table(np.repeat(ids, keep), ids[near].ravel(), np.take_along_axis(cosine, near, axis=1).ravel())
        best = best.filter(pa.array(best["cosine"].to_numpy() > -2))
        return pa.concat_tables([best.append_column("bridge", pa.array([False] * len(best), pa.bool_())), bridges])

    return run


def _introduce(k: int):
    """Pairs of different components among the neighbours of each vector that
    improve a list."""

    def run(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("centre")
        centre, member, own, worst = (bucket[c].to_numpy() for c in ("centre", "member", "own", "worst"))
        x = _unit(bucket["vector"])
        found: list[tuple] = []
        for group in np.split(np.arange(len(centre)), np.flatnonzero(np.diff(centre)) + 1):
            cosine = x[group] @ x[group].T
            a, b = np.nonzero((cosine > worst[group][:, None]) & (own[group][:, None] != own[group][None, :]))
            found.append((member[group][a], member[group][b], cosine[a, b]))
        node, other, cosine = (np.concatenate(part) for part in zip(*found, strict=True))
        # The same pair comes from several centres; one of them is enough.
        _, once = np.unique(np.stack([node, other]), axis=1, return_index=True)
        node, other, cosine = node[once], other[once], cosine[once]
        order = np.lexsort((-cosine, node))
        first = np.flatnonzero(np.append(True, np.diff(node[order]) != 0)) if len(order) else order
        place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        best = order[place < k]
        return _table(node[best], other[best], cosine[best])

    return run


def _nearest(links: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return links.groupBy("node", "other").agg(F.max("cosine").alias("cosine")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def linked_components(vectors: DataFrame, stored, least: float, k: int = 10, recall: float = 0.97, planes: int = 3, audited: int = 500) -> DataFrame:
    """(`id`, `component`) of every row of `vectors` (`node`, `vector`), which
    hold distinct vectors, that has a link: a cosine of at least `least`.

    Each round searches links between the components known so far. Rounds end
    when one finds none, a pair with a cosine of `least` has met in some block
    with a chance of at least `recall`, and none of `audited` vectors has a
    link to another component. Each round raises that chance, whether or not
    the table has links to measure it by."""
    count = vectors.count()
    width = len((vectors.first() or {"vector": []})["vector"])
    bits = max(0, int(np.log2(max(1, count) / 300)))
    buckets = max(1, count // 1500)
    kind = dict(vectors.dtypes)["vector"]
    # A random plane parts two vectors with a chance of their angle / pi.
    together = (1 - np.arccos(least) / np.pi) ** bits
    components = vectors.sparkSession.createDataFrame([], "id long, component long")
    labelled = vectors.withColumn("own", F.col("node"))
    lists = known = None
    missed = 1.0
    for round_ in itertools.count():
        if lists is not None:
            known = lists if known is None else stored(_nearest(known.drop("place").unionByName(lists.drop("place")), k), f"known-{round_}")
        normals = np.random.default_rng(round_).normal(size=(planes, bits, width))

        def sides(batches: Iterator[pa.RecordBatch], normals=normals) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _unit(batch.column(1))
                signs = [[((x @ n.T) > 0) @ (1 << np.arange(len(n)))] for n in normals]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.concatenate(signs).T.tolist(), pa.list_(pa.int64()))], names=["node", "vector", "own", "sides"]
                )

        sided = (
            labelled.select("node", "vector", "own")
            .mapInArrow(sides, f"node long, vector {kind}, own long, sides array<long>")
            .select("node", "vector", "own", F.posexplode("sides").alias("table", "side"))
        )
        # A group of many near copies lies on one side; it is dealt into blocks.
        sizes = stored(
            sided.groupBy("table", "side").agg(F.count("*").alias("rows"), F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).alias("blocks")), f"sizes-{round_}"
        )
        blocks = join_group_values(sided, sizes, ["table", "side"], "rows").withColumn("block", F.pmod(F.xxhash64("node", "table", F.lit(round_)), F.col("blocks")))
        start = stored(blocks.groupBy("table", "side", "block").applyInArrow(_best_in_block(k, least), f"{LINKS}, bridge boolean"), f"blocks-{round_}")
        lists = stored(_nearest(start.where("NOT bridge"), k), f"start-{round_}")

        # Each vector's list and those in whose lists it is meet at the vector,
        # and so do its nearest of all rounds, which may be of its component.
        worst = lists.groupBy("node").agg(F.when(F.count("*") >= k, F.min("cosine")).otherwise(-2.0).alias("worst"))
        members = labelled.join(worst, "node", "left").select(F.col("node").alias("member"), "own", F.coalesce("worst", F.lit(-2.0)).alias("worst"), "vector")
        back = Window.partitionBy("centre").orderBy(F.desc("cosine"), "member")
        reverse = (
            lists.select(F.col("other").alias("centre"), F.col("node").alias("member"), "cosine")
            .withColumn("place", F.row_number().over(back))
            .where(F.col("place") <= k)
        )
        near = lists if known is None else lists.unionByName(known)
        meetings = near.select(F.col("node").alias("centre"), F.col("other").alias("member")).unionByName(reverse.select("centre", "member")).distinct()
        introduced = (
            meetings.join(members, "member")
            .withColumn("bucket", F.pmod(F.xxhash64("centre"), F.lit(buckets)))
            .groupBy("bucket")
            .applyInArrow(_introduce(k), LINKS)
        )
        lists = stored(_nearest(lists.drop("place").unionByName(introduced), k), f"lists-{round_}")

        # The chance that one set of planes brings a pair into one block.
        met = together * (sizes.agg(F.sum(F.col("rows") / F.col("blocks")) / F.sum("rows")).first()[0] or 1.0)
        missed *= (1 - met) ** planes
        links = start.where("bridge").select("node", "other").unionByName(lists.where(F.col("cosine") >= least).select("node", "other"))
        if links.isEmpty():
            if missed > 1 - recall:
                planes = min(MOST_PLANES, math.ceil(math.log((1 - recall) / missed) / math.log(1 - met)))
                continue
            links = stored(_audit(labelled, least, audited), f"audit-{round_}")
            if links.isEmpty():
                return components
        edges = links.unionByName(components.select(F.col("id").alias("node"), F.col("component").alias("other")))
        components = stored(connected_components(edges, "node", "other"), f"components-{round_}")
        labelled = vectors.join(components.withColumnRenamed("id", "node"), "node", "left").select("node", "vector", F.coalesce("component", "node").alias("own"))


def _audit(labelled: DataFrame, least: float, audited: int) -> DataFrame:
    """(`node`, `other`): links of up to `audited` vectors to other components,
    from a comparison with all rows."""
    rows = labelled.orderBy(F.xxhash64("node", F.lit(4))).limit(audited).collect()
    ids, owners = np.array([r["node"] for r in rows], dtype=np.int64), np.array([r["own"] for r in rows], dtype=np.int64)
    probes = _unit(pa.array([r["vector"] for r in rows])) if rows else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, own = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            a, b = np.nonzero((probes @ _unit(batch.column(1)).T >= least) & (owners[:, None] != own[None, :]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(node[b])], names=["node", "other"])

    return labelled.select("node", "vector", "own").mapInArrow(compare, "node long, other long")


def _count_links(least: float):
    """Links of each vector in one or two parts of a component, each link
    weighing as many rows as share the linked vector. Pairs are compared by
    the task that holds both parts."""

    def run(block: pa.Table) -> pa.Table:
        ids, x, copies, side = block["node"].to_numpy(), _unit(block["vector"]), block["copies"].to_numpy(), block["side"].to_numpy()
        two = block["low"][0] != block["high"][0]
        linked = np.zeros(len(ids), dtype=np.int64)
        for begin in range(0, len(ids), 1000):
            near = x[begin : begin + 1000] @ x.T >= least
            if two:
                near &= side[begin : begin + 1000][:, None] != side[None, :]
            near[np.arange(len(near)), begin + np.arange(len(near))] = False
            linked[begin : begin + 1000] = near @ copies
        return pa.table({"node": ids, "links": linked})

    return run


def near_duplicate_vectors(table: DataFrame, least: float = 0.95, k: int = 10, recall: float = 0.97) -> DataFrame:
    """(`vec_id`, `n_links`, `component_id`, `kept`) for every row of `table`
    (`vec_id`, unique, and `embedding`).

    Two rows are linked when the cosine of their vectors, in double precision,
    is at least `least`. `n_links` counts the other rows linked directly,
    `component_id` is the least `vec_id` reachable by links, and `kept` marks
    the row that bears it. Vectors that can't be compared (see
    `usable_vectors`) have no links. No group of copies is capped."""
    spark = table.sparkSession
    path = work_path(spark, "neighbour-graph")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    usable = stored(usable_vectors(table), "usable")
    distinct = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct")
    components = linked_components(distinct.select("node", "vector"), stored, least, k, recall)

    members = components.withColumnRenamed("id", "node").join(distinct, "node")
    parts = members.groupBy("component").agg(F.count("*").alias("size"), F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("parts"))
    placed = join_group_values(members, parts, ["component"], "size").withColumn("side", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", F.least("side", "with").alias("low"), F.greatest("side", "with").alias("high"), "side", "node", "vector", "copies"
    )
    links = (
        pairs.groupBy("component", "low", "high").applyInArrow(_count_links(least), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    )
    named = stored(
        distinct.join(components.withColumnRenamed("id", "node"), "node", "left")
        .join(links, "node", "left")
        .select("vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "named",
    )
    linked = join_group_values(usable, named, ["vector"], "copies").select("vec_id", "n_links", "component_id")
    everyone = table.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    return everyone.join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all `embeddings`: cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)
