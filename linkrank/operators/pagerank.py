"""Fixed-step PageRank in five modes, plus converged variants.

All modes share one loop. Each step joins the current ranks to the weighted
links on the source id, multiplies, and sums what every target receives. The
modes differ only in the start value, the teleport term, the self links added
to the cached link table, and a final rescale:

| mode            | start               | teleport  | self links                     | finish            |
| --------------- | ------------------- | --------- | ------------------------------ | ----------------- |
| standard        | (1-d)/N on V        | (1-d)/N   | weight 0 for every id in V     | -                 |
| dense           | (1-d)/N on 0..N-1   | (1-d)/N   | weight 0 for every id in 0..N-1| -                 |
| normalized      | 1 on V              | 1-d       | weight 0 for every id in V     | ranks sum to |V|  |
| sparse          | 1/N on citing ids   | (1-d)/N   | none                           | -                 |
| self_retaining  | m(v)/N              | (1-d)/N   | weight 1 for every id in 0..N-1| -                 |

A weight-0 self link keeps a vertex in the rank table every step (it then
gets the teleport value even when nothing cites it); a weight-1 self link
passes the vertex's whole rank to itself. Self links never count in an
out-degree. With them, a step reads the rank table exactly once.

N is the number of vertex records, V the vertex set (records plus edge
endpoints), m(v) = [v in 0..N-1] + [v cites something]. No mode redistributes
the rank of vertices that cite nothing.

Plan shape, per step: the rank table (|V| rows) is shuffled to the edge
partitions; the edges, collapsed to distinct (src, dst) pairs with a weight,
stay where they were partitioned once before the loop; contributions are
summed with map-side partial aggregation, so a heavily cited vertex costs one
row per map task. A source whose pairs exceed an even share of a partition is
split across several partitions by a salt on the target, and its rank row is
replicated once per salt through a broadcast of the hot-source table, whose
size is bounded by the number of partitions. The rank table is checkpointed to
the session's checkpoint folder every two steps by default, which cuts the
lineage and lets the loop resume from shared storage after an executor is
lost.

A single graph with many links is ranked in blocks of arrays instead, where a
step neither joins nor sorts ids (see `linkrank.operators.blocks`).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.blocks import BLOCK_LINKS, LinkBlocks, lay_out_links
from linkrank.operators.graph import Graph, vertex_ids
from linkrank.operators.skew import join_group_values
from linkrank.sources.storage import free_unused_files, shared_dir

MODES = ("standard", "dense", "normalized", "sparse", "self_retaining")
DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 10
RANGE_IDS = 100_000
# Links that a partition should hold. Links to the same target that share a
# partition are summed before they are sent, so fewer partitions send less.
PARTITION_LINKS = 8_000_000
# Edge rows from which the links of a single graph are laid out in blocks (see
# `lay_out_links`). That makes steps short, but takes longer to begin with.
MANY_LINKS = 2_000_000
# Steps of a converging ranking after which the files of earlier ones are freed.
FREE_EVERY = 4


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown ranking mode {mode!r}; choose one of {', '.join(MODES)}")


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass
class Transitions:
    """Weighted edge pairs laid out for the loop.

    `edges` holds (`*keys`, `src`, `dst`, `weight`) plus `salt` when some
    sources are hot, hash-partitioned and sorted on (`*keys`, `src`[, `salt`])
    and persisted; `salts` holds
    (`*keys`, `src`, `salts`) for hot sources only, at most one row per
    partition of the edge table.
    """

    edges: DataFrame
    salts: DataFrame | None
    keys: tuple[str, ...]
    source: DataFrame | None = None

    def release(self) -> None:
        self.edges.unpersist()
        for df in (self.salts, self.source):
            if df is not None:
                df.unpersist()


def counted_pairs(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (src, dst) pairs with `mult`, their number of edge rows."""
    return edges.groupBy(*keys, "src", "dst").agg(F.count("*").alias("mult"))


def weighted_pairs(edges: DataFrame, keys: Sequence[str] = (), counted: DataFrame | None = None) -> DataFrame:
    """Distinct (src, dst) pairs with `weight` = multiplicity / out-degree and
    `fanout` = distinct targets of the source. Summing over the pairs equals
    summing over the edge rows, so parallel edges still count each time. The
    pairs of a hot source are weighted where they are, not in one task.
    `counted` passes in the cached `counted_pairs` of the edges; they are read
    several times."""
    k = list(keys)
    pairs = counted_pairs(edges, k) if counted is None else counted
    per_src = pairs.groupBy(*k, "src").agg(F.sum("mult").alias("out"), F.count("*").alias("fanout"))
    return join_group_values(pairs, per_src, [*k, "src"], "fanout").select(
        *k, "src", "dst", (F.col("mult") / F.col("out")).alias("weight"), "fanout"
    )


def prepare_transitions(
    edges: DataFrame,
    keys: Sequence[str] = (),
    dst_filter: Column | None = None,
    hot_threshold: int | None = None,
    self_pairs: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> Transitions:
    """Weight the edges once, split hot sources, partition and persist.

    `dst_filter` drops pairs after the weights are fixed (dense mode keeps
    out-degrees that count targets outside its id range). `self_pairs`
    (`*keys`, `id`, `weight`) adds a link from each listed vertex to itself
    that does not count in any out-degree: weight 0 keeps a vertex in the rank
    table every step, weight 1 passes its whole rank to itself. A source is
    hot when it has more pairs than `hot_threshold`, by default an even share
    of one partition (pairs / partitions, at least 100,000). `pairs` passes
    in the output of `weighted_pairs` when several runs share one graph."""
    spark = edges.sparkSession
    k = list(keys)
    parts = _partitions(spark)
    owned = pairs is None
    counted = None
    if pairs is None:
        counted = counted_pairs(edges, k).persist(StorageLevel.MEMORY_AND_DISK)
        pairs = weighted_pairs(edges, k, counted)
    if dst_filter is not None:
        pairs = pairs.where(dst_filter)
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK) if owned else pairs
    # One pass over the pairs gives both the even share per partition and the
    # largest fan-out; hot sources are only looked for when one exceeds it.
    stats = pairs.agg(F.count("*").alias("total"), F.max("fanout").alias("widest")).first()
    if counted is not None:
        # Only frees the counts; the weighted pairs stay cached.
        counted.unpersist()
    parts = min(parts, max(spark.sparkContext.defaultParallelism, math.ceil((stats["total"] or 0) / PARTITION_LINKS)))
    if hot_threshold is None:
        hot_threshold = max(100_000, math.ceil((stats["total"] or 0) / parts))
    n_hot = 0
    if (stats["widest"] or 0) > hot_threshold:
        hot = (
            pairs.where(F.col("fanout") > hot_threshold)
            .select(*k, "src", "fanout")
            .distinct()
            .select(*k, "src", F.ceil(F.col("fanout") / F.lit(hot_threshold)).cast("int").alias("n_salts"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        n_hot = hot.count()
    links = pairs.select(*k, "src", "dst", "weight")
    if self_pairs is not None:
        links = links.unionByName(
            self_pairs.select(*k, F.col("id").alias("src"), F.col("id").alias("dst"), "weight")
        )
    if n_hot:
        salted = links.join(F.broadcast(hot), [*k, "src"], "left").select(
            *k,
            "src",
            F.when(F.col("n_salts").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64("dst"), F.col("n_salts")).cast("int"))
            .alias("salt"),
            "dst",
            "weight",
        )
        salts = hot.select(*k, "src", F.sequence(F.lit(0), F.col("n_salts") - 1).alias("salts"))
        salts = salts.persist(StorageLevel.MEMORY_AND_DISK)
        salts.count()
        layout = [*k, "src", "salt"]
    else:
        # Without hot sources the join key is the source alone; a constant
        # salt would be folded into a filter and break the co-partitioning.
        salted = links
        salts = None
        layout = [*k, "src"]
    laid_out = (
        salted.repartition(parts, *layout)
        .sortWithinPartitions(*layout)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Materialized now, so that every step's plan sees its partitioning and
    # joins to it without moving the edges again.
    laid_out.count()
    if n_hot:
        hot.unpersist()
    return Transitions(laid_out, salts, tuple(k), pairs if owned else None)


def linked_ranks(trans: Transitions, ranks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The cached links whose source has a row in `ranks`, with that row's
    `columns`.

    The links stay where they are; the rank table (one row per vertex) moves to
    them, or is broadcast when adaptive execution finds it under the broadcast
    size limit. The row of a hot source goes to each part of its links."""
    k = list(trans.keys)
    src_ranks = ranks.select(*k, F.col("id").alias("src"), *columns)
    on = [*k, "src"]
    if trans.salts is not None:
        src_ranks = src_ranks.join(F.broadcast(trans.salts), on, "left").select(
            *k, "src", *columns, F.explode(F.coalesce(F.col("salts"), F.array(F.lit(0)))).alias("salt")
        )
        on = [*k, "src", "salt"]
    return trans.edges.join(src_ranks, on)


def propagate_step(trans: Transitions, ranks: DataFrame, carry: Sequence[str] = (), previous: bool = False) -> DataFrame:
    """Contributions `rank * weight` per link, as (`*keys`, `id` = target,
    `c`, `*carry`), before summation. Only ranked sources send. With
    `previous`, a zero-weight self link also reports its vertex's current
    rank as `prev`."""
    extra = [F.when(F.col("weight") == 0.0, F.col("rank")).alias("prev")] if previous else []
    return linked_ranks(trans, ranks, ["rank", *carry]).select(
        *trans.keys, F.col("dst").alias("id"), (F.col("rank") * F.col("weight")).alias("c"), *carry, *extra
    )


def propagate(weighted_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One round of propagation: for each target that receives something from a
    ranked source, `incoming` = sum of `rank * weight` over its edge rows.

    `weighted_edges` has (`src`, `dst`, `weight`), one row per edge row;
    `ranks` has (`id`, `rank`), one row per id. No damping or teleport is
    applied."""
    return sent_ranks(weighted_edges, ranks).groupBy("id").agg(F.sum("c").alias("incoming"))


def sent_ranks(weighted_edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """What every edge row of a ranked source carries: (`id` = target, `c`). The
    edges of a source with a large part of all rows are not gathered in one
    task; its rank is brought to them instead."""
    sources = weighted_edges.groupBy("src").agg(F.count("*").alias("rows"))
    ranked = sources.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
    return join_group_values(weighted_edges, ranked, ["src"], "rows").select(
        F.col("dst").alias("id"), (F.col("rank") * F.col("weight")).alias("c")
    )


class Checkpointer:
    """Persists each step's ranks and cuts the lineage every `every` steps
    with a reliable checkpoint in the shared folder."""

    def __init__(self, spark, every: int):
        self.every = max(1, every)
        shared_dir(spark)
        self.held: list[DataFrame] = []

    def step(self, ranks: DataFrame, index: int, last: bool) -> DataFrame:
        if last or index % self.every == 0:
            out = ranks.checkpoint(eager=True)
            self.release()
            return out
        ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
        self.held.append(ranks)
        return ranks

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held = []


def dense_range(graph: Graph, n_table: DataFrame | None, n: int | None) -> DataFrame:
    """Ids 0..N-1 (per key). For keyed graphs each range is cut into pieces of
    `RANGE_IDS` ids, which are spread over the tasks and filled in there."""
    k = list(graph.keys)
    if not k:
        return graph.spark.range(n).select(F.col("id"))
    size = F.lit(RANGE_IDS).cast("bigint")
    pieces = n_table.where("n > 0").select(*k, "n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, size)).alias("first"))
    last = F.least(F.col("first") + size, F.col("n")) - 1
    return pieces.repartition(*k, "first").select(*k, F.explode(F.sequence("first", last)).alias("id"))


def check_dense(edges: DataFrame, n: Column) -> None:
    """Raise `ValueError` if an id outside 0..N-1 cites into that range."""
    outside = (F.col("src") < 0) | (F.col("src") >= n)
    bad = edges.where(outside & (F.col("dst") >= 0) & (F.col("dst") < n)).select("src", "dst").limit(1).collect()
    if bad:
        raise ValueError(
            f"dense mode needs every citing id inside 0..N-1 when it cites into that range; "
            f"found {bad[0]['src']} -> {bad[0]['dst']}"
        )


def pagerank(
    graph: Graph,
    mode: str = "standard",
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    n: int | None = None,
    checkpoint_every: int = 2,
    hot_threshold: int | None = None,
    start: DataFrame | None = None,
    start_step: int = 0,
    on_checkpoint=None,
    after_step=None,
    pairs: DataFrame | GraphBlocks | None = None,
) -> DataFrame:
    """Rank the vertices of `graph` in one of the five modes; returns
    (`*keys`, `id`, `rank`), materialized in the checkpoint folder.

    `n` overrides N (unkeyed graphs only). `start` and `start_step` resume a
    run from saved ranks; `on_checkpoint(step, ranks)` is called after every
    checkpoint, for jobs that keep their own saved state, and
    `after_step(step)` after every step. `pairs` is the output of
    `links_for_modes`, for callers that rank one graph in several modes.
    """
    _check_mode(mode)
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    spark = graph.spark
    k = list(graph.keys)
    d = float(damping)
    uses_n = mode != "normalized"

    # N, as a literal for one graph or a per-key column for several.
    n_table = None
    if k:
        if n is not None:
            raise ValueError("n can only be given for an unkeyed graph")
        n_table = graph.vertex_counts().persist(StorageLevel.MEMORY_AND_DISK)
        # A graph without vertex records has no row in the counts.
        uncounted = graph.edges.select(*k).distinct().join(n_table, k, "left_anti").limit(5).collect() if uses_n else []
        if uncounted:
            names = ", ".join(str(tuple(row)) for row in uncounted)
            raise ValueError(f"mode {mode} needs at least one vertex record per graph; there is none for {names}")
    else:
        n = graph.vertex_count() if n is None else int(n)
        if uses_n and n <= 0:
            raise ValueError(f"mode {mode} needs N > 0; the graph has no vertex records")

    def attach_n(df: DataFrame) -> DataFrame:
        return df.join(n_table, k) if k else df

    n_col = F.col("n") if k else F.lit(float(n or 0))
    teleport = F.lit(1.0 - d) if mode == "normalized" else (F.lit(1.0 - d) / n_col)
    carry = ["_t"] if (k and uses_n) else []
    t_col = F.col("_t") if carry else teleport

    def with_teleport(df: DataFrame, rank: Column) -> DataFrame:
        if carry:
            return attach_n(df).select(*k, "id", rank.alias("rank"), teleport.alias("_t"))
        return df.select(*k, "id", rank.alias("rank"))

    if isinstance(pairs, GraphBlocks) or (not k and has_many_links(graph.edges)):
        if mode == "dense":
            check_dense(graph.edges, F.lit(n))
        laid_out = pairs if isinstance(pairs, GraphBlocks) else lay_out_graph(graph, n, hot_threshold)
        try:
            state = rank_in_blocks(laid_out, mode, iterations, d, checkpoint_every, start, start_step, on_checkpoint, after_step)
            result = laid_out.blocks.rows(state, ["rank"]).where("rank IS NOT NULL")
            if mode == "normalized":
                mean = result.agg(F.avg("rank")).first()[0] or 1.0
                result = result.select("id", (F.col("rank") / F.lit(mean)).alias("rank"))
            return result.checkpoint()
        finally:
            if laid_out is not pairs:
                laid_out.unpersist()

    edges = graph.edges.select(*k, "src", "dst")
    dst_filter = None
    if mode == "dense":
        check_dense(attach_n(edges), n_col)
        if k:
            # Weights first: out-degrees count targets outside the range too.
            weighted = weighted_pairs(edges, k) if pairs is None else pairs
            pairs = attach_n(weighted).where((F.col("dst") >= 0) & (F.col("dst") < F.col("n"))).drop("n")
            pairs = pairs.checkpoint()
        else:
            dst_filter = (F.col("dst") >= 0) & (F.col("dst") < F.lit(n))

    # The vertices kept in the rank table by a zero-weight self link, or
    # given a weight-1 self link (self_retaining).
    if mode in ("standard", "normalized"):
        members = vertex_ids(graph)
    elif mode in ("dense", "self_retaining"):
        members = dense_range(graph, n_table, n)
    else:
        members = None
    self_weight = 1.0 if mode == "self_retaining" else 0.0
    self_pairs = None if members is None else members.select(*k, "id", F.lit(self_weight).alias("weight"))
    trans = prepare_transitions(edges, k, dst_filter, hot_threshold, self_pairs, pairs)

    if start is not None:
        ranks = with_teleport(start, F.col("rank"))
    elif mode in ("standard", "dense"):
        ranks = with_teleport(members, teleport)
    elif mode == "normalized":
        ranks = members.select(*k, "id", F.lit(1.0).alias("rank"))
    elif mode == "sparse":
        ranks = with_teleport(edges.select(*k, F.col("src").alias("id")).distinct(), F.lit(1.0) / n_col)
    else:  # self_retaining: m(v) = [v in 0..N-1] + [v cites something]
        citing = edges.select(*k, F.col("src").alias("id")).distinct()
        m = members.unionByName(citing).groupBy(*k, "id").agg(F.count("*").alias("m"))
        ranks = with_teleport(m, F.col("m") / n_col)

    ckpt = Checkpointer(spark, checkpoint_every)
    try:
        if start is None and iterations == 0:
            ranks = ckpt.step(ranks, 0, True)
        for step in range(start_step + 1, iterations + 1):
            sums = propagate_step(trans, ranks, carry).groupBy(*k, "id").agg(
                F.sum("c").alias("s"), *([F.max("_t").alias("_t")] if carry else [])
            )
            ranks = sums.select(*k, "id", (t_col + F.lit(d) * F.col("s")).alias("rank"), *carry)
            last = step == iterations
            ranks = ckpt.step(ranks, step, last)
            if on_checkpoint is not None and (last or step % ckpt.every == 0):
                on_checkpoint(step, ranks.select(*k, "id", "rank"))
            if after_step is not None:
                after_step(step)

        result = ranks.select(*k, "id", "rank")
        if mode == "normalized":
            scale = result.groupBy(*k).agg((F.count("*") / F.sum("rank")).alias("_scale"))
            joined = result.crossJoin(F.broadcast(scale)) if not k else result.join(scale, k)
            result = joined.select(*k, "id", (F.col("rank") * F.col("_scale")).alias("rank")).checkpoint(eager=True)
        return result
    finally:
        ckpt.release()
        trans.release()
        if n_table is not None:
            n_table.unpersist()


@dataclass
class GraphBlocks:
    """A graph laid out once for rankings in any mode. The ids are V and 0..N-1,
    each with the fixed numbers `cites` (its citation rows) and `vertex` (1 for
    V); what an id sends is shared among its citation rows."""

    blocks: LinkBlocks
    ids: DataFrame
    n: int

    def unpersist(self) -> None:
        self.blocks.release()
        self.ids.unpersist()


def has_many_links(edges: DataFrame) -> bool:
    """Whether a graph is worth laying out in blocks."""
    return edges.count() >= MANY_LINKS


def lay_out_graph(graph: Graph, n: int, hot_threshold: int | None = None) -> GraphBlocks:
    shared_dir(graph.spark)
    edges = graph.edges.select("src", "dst")
    one, zero = F.lit(1.0), F.lit(0.0)
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), one.alias("cites")), F.struct(F.col("dst").alias("id"), zero.alias("cites"))))
    found = (
        graph.vertices.select("id", zero.alias("cites"), one.alias("vertex"))
        .unionByName(edges.select(ends.alias("end")).select("end.id", "end.cites", one.alias("vertex")))
        .unionByName(graph.spark.range(n).select("id", zero.alias("cites"), zero.alias("vertex")))
    )
    ids = found.groupBy("id").agg(F.sum("cites").alias("cites"), F.max("vertex").alias("vertex")).persist(StorageLevel.MEMORY_AND_DISK)
    shares = ids.select("id", F.when(F.col("cites") > 0, 1 / F.col("cites")).otherwise(0.0).alias("share"))
    return GraphBlocks(lay_out_links(ids, edges, ids, hot_threshold or BLOCK_LINKS, shares), ids, n)


def links_for_modes(graph: Graph, n: int) -> DataFrame | GraphBlocks:
    """What `pagerank` takes as `pairs`, to rank one graph in several modes."""
    if has_many_links(graph.edges):
        return lay_out_graph(graph, n)
    return weighted_pairs(graph.edges).persist(StorageLevel.MEMORY_AND_DISK)


def rank_in_blocks(laid_out, mode, iterations, damping, checkpoint_every=2, start=None, start_step=0, on_checkpoint=None, after_step=None) -> DataFrame:
    """`pagerank` of one graph that is laid out in blocks, as a state of these; an
    id without a rank has NaN."""
    blocks, n = laid_out.blocks, laid_out.n
    teleport = 1 - damping if mode == "normalized" else (1 - damping) / n

    def ranked(ids, vertex):
        """The ids that keep a rank whatever they receive."""
        return vertex > 0 if mode in ("standard", "normalized") else (ids >= 0) & (ids < n) if mode == "dense" else np.zeros(len(ids), bool)

    def first(ids, fixed):
        cites, vertex = fixed
        if mode == "sparse":
            return np.where(cites > 0, 1 / n, np.nan)
        if mode == "self_retaining":
            times = ((ids >= 0) & (ids < n)).astype(float) + (cites > 0)
            return np.where(times > 0, times / n, np.nan)
        return np.where(ranked(ids, vertex), 1.0 if mode == "normalized" else teleport, np.nan)

    def update(sums, ids, fixed, before):
        if mode == "self_retaining":
            sums = sums + np.where((ids >= 0) & (ids < n), np.nan_to_num(before), 0.0)
        kept = ranked(ids, fixed[1]) if mode in ("standard", "normalized", "dense") else sums > 0
        return np.where(kept, teleport + damping * sums, np.nan), []

    if start is None:
        state = blocks.fill(first)
    else:
        state = blocks.vectors(laid_out.ids.select("id").join(start.select("id", "rank"), "id", "left"), ["rank"])
    for step in range(start_step + 1, iterations + 1):
        state = blocks.step(state, update, before=mode == "self_retaining")
        saved = step == iterations or step % max(1, checkpoint_every) == 0
        if saved:
            state = state.checkpoint()
        if saved and on_checkpoint is not None:
            on_checkpoint(step, blocks.rows(state, ["rank"]).where("rank IS NOT NULL"))
        if after_step is not None:
            after_step(step)
    return state


def _converge_in_blocks(graph: Graph, teleport: float, damping: float, tolerance: float, max_iterations: int, hot_threshold: int | None) -> tuple[DataFrame, int]:
    """`_converge` for a graph with many links."""
    spark = graph.spark
    counted = counted_pairs(graph.edges).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = weighted_pairs(graph.edges, counted=counted).persist(StorageLevel.MEMORY_AND_DISK)
    none = F.lit(0.0)
    # What a vertex passes to itself, and whether it passes on anything.
    ends = (
        vertex_ids(graph).select("id", none.alias("own"), none.alias("cites"))
        .unionByName(pairs.select(F.col("src").alias("id"), F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(none).alias("own"), F.lit(1.0).alias("cites")))
    )
    ids = ends.groupBy("id").agg(F.max("own").alias("own"), F.max("cites").alias("cites")).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = lay_out_links(ids, pairs.where("src != dst").select("src", "dst", "weight"), ids, hot_threshold or BLOCK_LINKS)
    counted.unpersist()
    pairs.unpersist()

    def update(sums, _, fixed, before):
        own, cites = fixed
        new = (teleport + damping * sums[0]) / (1 - damping * own)
        return new, [float(np.max(np.abs(new - before[0]) / before[0])), teleport * len(new), float(np.sum(new * (1 - damping * cites)))]

    try:
        state, scale = blocks.vectors(ids.select("id", F.lit(teleport).alias("rank")), ["rank"]), 1.0
        for step in range(1, max_iterations + 1):
            state = blocks.step(state, update, scale=scale, before=True).checkpoint()
            stats = state.agg(*[total(F.get("stats", F.lit(i))).alias(name) for i, (name, total) in enumerate((("change", F.max), ("enters", F.sum), ("leaves", F.sum)))]).first()
            if stats["change"] is None or stats["change"] <= tolerance:
                return blocks.rows(state, ["rank"]).checkpoint(), step
            scale = stats["enters"] / stats["leaves"]
            if step % FREE_EVERY == 0:
                free_unused_files(spark)
        raise RuntimeError(f"ranks did not converge within {max_iterations} steps")
    finally:
        blocks.release()
        ids.unpersist()


def _converge(
    graph: Graph,
    teleport: float,
    damping: float,
    tolerance: float,
    max_iterations: int,
    hot_threshold: int | None,
) -> tuple[DataFrame, int]:
    """Iterate the standard recurrence from `teleport` on V until no rank moves
    by more than `tolerance` relative to its previous value.

    Plain steps shrink the missing rank by little more than the damping factor
    each. Two things make far fewer steps do, and don't move the fixed point:

    - What a vertex passes to itself by citing itself is solved for in each step,
      instead of being built up over many.
    - Between steps all ranks are multiplied by one factor, so that the rank that
      enters the graph (the teleport terms) equals the rank that leaves it. The
      loop then converges as if no rank were lost: at the damping factor per step
      at worst, and usually much faster.

    Every vertex has a zero-weight self link, which keeps it in the rank table
    and reports its previous rank into the same aggregation, so the change is
    measured without a join. Each step is checkpointed, so the lineage stays one
    step deep however many steps it takes."""
    if graph.keys:
        raise ValueError("converged ranking works on one graph at a time")
    spark = graph.spark
    shared_dir(spark)
    edges = graph.edges.select("src", "dst")
    if has_many_links(edges):
        return _converge_in_blocks(graph, teleport, damping, tolerance, max_iterations, hot_threshold)
    cites = vertex_ids(graph).select("id", F.lit(0).alias("cites")).unionByName(edges.select(F.col("src").alias("id"), F.lit(1).alias("cites")))
    ranks = cites.groupBy("id").agg(F.lit(teleport).alias("rank"), F.max("cites").alias("cites")).checkpoint(eager=True)
    trans = prepare_transitions(edges, (), None, hot_threshold, ranks.select("id", F.lit(0.0).alias("weight")))
    itself = F.col("src") == F.col("dst")
    solved = (F.lit(teleport) + F.lit(damping) * F.col("s")) / (1 - F.lit(damping) * F.col("own"))
    try:
        for step in range(1, max_iterations + 1):
            new = (
                linked_ranks(trans, ranks, ["rank", "cites"])
                .groupBy(F.col("dst").alias("id"))
                .agg(
                    F.sum(F.when(itself, 0.0).otherwise(F.col("rank") * F.col("weight"))).alias("s"),
                    F.max(F.when(itself, F.col("weight"))).alias("own"),
                    F.max(F.when(itself, F.col("rank"))).alias("prev"),
                    F.max(F.when(itself, F.col("cites"))).alias("cites"),
                )
                .select("id", solved.alias("rank"), "prev", "cites")
            )
            # The statistics a step needs are observed while it is checkpointed,
            # so deciding whether to stop costs no extra pass.
            observed = Observation(f"step-{uuid.uuid4().hex}")
            new = new.observe(
                observed,
                F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("prev")).alias("change"),
                F.sum(F.lit(teleport)).alias("enters"),
                F.sum(F.col("rank") * (1 - F.lit(damping) * F.col("cites"))).alias("leaves"),
            ).checkpoint(eager=True)
            stats = observed.get
            if stats["change"] is None or stats["change"] <= tolerance:
                return new.select("id", "rank"), step
            ranks = new.select("id", (F.col("rank") * F.lit(stats["enters"] / stats["leaves"])).alias("rank"), "cites")
            if step % FREE_EVERY == 0:
                free_unused_files(spark)
        raise RuntimeError(f"ranks did not converge within {max_iterations} steps")
    finally:
        trans.release()


def pagerank_until_converged(
    graph: Graph,
    damping: float = DEFAULT_DAMPING,
    tolerance: float = 1e-12,
    max_iterations: int = 1000,
    hot_threshold: int | None = None,
) -> DataFrame:
    """The standard recurrence run to its fixed point: (`id`, `rank`, `steps`)
    with `steps` the synchronous steps from the start (1-d)/N until no rank
    changed by more than `tolerance` relative. Dangling mass is still lost."""
    n = graph.vertex_count()
    if n <= 0:
        raise ValueError("the graph has no vertex records")
    ranks, steps = _converge(graph, (1.0 - damping) / n, damping, tolerance, max_iterations, hot_threshold)
    return ranks.select("id", "rank", F.lit(steps).cast("int").alias("steps"))


def pagerank_textbook(
    graph: Graph,
    damping: float = DEFAULT_DAMPING,
    tolerance: float = 1e-12,
    max_iterations: int = 1000,
    hot_threshold: int | None = None,
) -> DataFrame:
    """Converged PageRank whose ranks sum to 1: the rank of vertices that cite
    nothing is spread evenly over all |V| vertices, and the teleport term is
    (1-d)/|V|.

    Both terms give every vertex the same amount. So these ranks are in
    proportion to those of the recurrence in which that rank is lost, and
    dividing the latter by their sum gives the former."""
    m = vertex_ids(graph).count()
    if m == 0:
        raise ValueError("the graph has no vertices")
    ranks, _ = _converge(graph, (1.0 - damping) / m, damping, tolerance, max_iterations, hot_threshold)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
