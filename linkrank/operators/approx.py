"""Approximate statistics of citations and ranks, cheap enough to run on
every load.

Sketches are Spark's built-in aggregates: HyperLogLog for distinct counts
(fixed memory per group, insensitive to repeated rows; HyperLogLog++ per
group, the DataSketches HLL sketch for whole-table counts, whose sketch is one
compact buffer even at high precision) and the Greenwald-Khanna summary
behind `percentile_approx` for quantiles. All merge partial results before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_rank_quantiles(ranks: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Ranks at the given quantiles: each value is a rank some id has, within
    |V| / `accuracy` positions of the exact quantile."""
    qs = [float(q) for q in quantiles]
    values = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")


def approx_distinct_citers(citations: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct citing ids per cited id. The sketch of an id grows
    with its citers up to 2^`lg_config_k` buckets (relative standard error
    about 1.6% at 12); small counts are nearly exact."""
    return citations.groupBy("dst").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_config_k)), F.lit(1)).cast("bigint").alias("estimate")
    )


def heavy_cited(citations: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Cited ids that take at least `share` of all citation rows, with their
    estimated counts. One scan that keeps `tracked` ids in memory."""
    most = int(1 / share) + 1
    found = citations.agg(F.expr(f"approx_top_k(dst, {most}, {tracked})").alias("top"), F.count("dst").alias("total"))
    return (
        found.select("total", F.explode("top").alias("heavy"))
        .where(F.col("heavy.count") >= F.lit(share) * F.col("total"))
        .select(F.col("heavy.item").alias("dst"), F.col("heavy.count").cast("bigint").alias("estimate"))
    )


def approx_vertex_count(graph: Graph, lg_config_k: int = 16) -> DataFrame:
    """Estimated |V| and distinct citing ids, and the exact number of edge
    rows, in one pass over each table without a full distinct. The sketches
    have 2^lg_config_k buckets (relative standard error about 0.4% at 16)."""
    ids = graph.vertices.select("id", F.lit(0).alias("edge")).unionByName(
        graph.edges.select(F.col("src").alias("id"), F.lit(1).alias("edge"))
    ).unionByName(graph.edges.select(F.col("dst").alias("id"), F.lit(0).alias("edge")))
    citing = F.when(F.col("edge") == 1, F.col("id"))
    return ids.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).cast("bigint").alias("vertices"),
        F.hll_sketch_estimate(F.hll_sketch_agg(citing, lg_config_k)).cast("bigint").alias("citing"),
        F.sum("edge").cast("bigint").alias("edge_rows"),
    )
