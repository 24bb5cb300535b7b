"""Comparisons of the ranking modes on one graph.

Mode results are held in one long table (`mode`, `id`, `rank`), so every
comparison is a grouping by mode or by id rather than a chain of joins.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, edge_weights, vertex_ids
from linkrank.operators.ordering import average_positions, top_k_per_key
from linkrank.operators.pagerank import DEFAULT_DAMPING, MODES
from linkrank.operators.together import long_form, pagerank_modes


def rank_all_modes(graph: Graph, modes: Sequence[str] = MODES, **options) -> DataFrame:
    """(`mode`, `id`, `rank`) for every requested mode, all ranked in one loop
    over one copy of the links."""
    return long_form(pagerank_modes(graph, modes, **options), list(modes), "mode")


def _mode_table(spark, modes: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(m, i) for i, m in enumerate(modes)], "mode string, mode_order int")


def rank_mass_summary(mode_ranks: DataFrame, modes: Sequence[str] = MODES) -> DataFrame:
    """Rows, total, minimum and maximum rank per mode; a mode without rows has
    total 0.0 and null extremes."""
    stats = mode_ranks.groupBy("mode").agg(
        F.count("*").alias("rows"),
        F.sum("rank").alias("total"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )
    listed = _mode_table(mode_ranks.sparkSession, modes)
    return listed.join(stats, "mode", "left").select(
        "mode",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
        "min_rank",
        "max_rank",
    )


def compare_modes(mode_ranks: DataFrame, modes: Sequence[str] = MODES) -> DataFrame:
    """One row per id returned by any mode, one rank column per mode (null
    where the mode has no row for the id). A single grouping by id."""
    return (
        mode_ranks.groupBy("id")
        .pivot("mode", list(modes))
        .agg(F.first("rank"))
        .select("id", *[F.col(m).cast("double").alias(m) for m in modes])
    )


def top_k_overlap(mode_ranks: DataFrame, modes: Sequence[str] = MODES, k: int = 100) -> DataFrame:
    """For every unordered pair of modes, the ids common to their top-k lists
    and the Jaccard index of the two lists (0.0 when both are empty)."""
    tops = top_k_per_key(mode_ranks, ["mode"], k).select("mode", "id")
    sizes = tops.groupBy("mode").agg(F.count("*").alias("size"))
    a = tops.select(F.col("mode").alias("mode_a"), "id")
    b = tops.select(F.col("mode").alias("mode_b"), "id")
    common = a.join(b, "id").groupBy("mode_a", "mode_b").agg(F.count("*").alias("common"))
    spark = mode_ranks.sparkSession
    pairs = spark.createDataFrame(list(itertools.combinations(modes, 2)), "mode_a string, mode_b string")
    sa = sizes.select(F.col("mode").alias("mode_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("mode").alias("mode_b"), F.col("size").alias("size_b"))
    joined = pairs.join(common, ["mode_a", "mode_b"], "left").join(sa, "mode_a", "left").join(sb, "mode_b", "left")
    c = F.coalesce("common", F.lit(0))
    union = F.coalesce("size_a", F.lit(0)) + F.coalesce("size_b", F.lit(0)) - c
    return joined.select(
        "mode_a",
        "mode_b",
        c.cast("bigint").alias("common"),
        F.when(union == 0, F.lit(0.0)).otherwise(c / union).alias("jaccard"),
    )


def rank_correlation(mode_ranks: DataFrame, base: str = "standard", modes: Sequence[str] = MODES) -> DataFrame:
    """Spearman correlation of every other mode with `base`, over the ids both
    return: the Pearson correlation of their positions, equal scores sharing
    the mean position. Null for fewer than two ids or a constant side."""
    others = [m for m in modes if m != base]
    ref = mode_ranks.where(F.col("mode") == base).select("id", F.col("rank").alias("ref"))
    pairs = (
        mode_ranks.where(F.col("mode").isin(others))
        .join(ref, "id")
        .select("mode", "id", "ref", "rank")
    )
    with_ref_pos = average_positions(pairs, "ref", ["mode"], "p_ref")
    both = average_positions(with_ref_pos, "rank", ["mode"], "p_mode")
    stats = both.groupBy("mode").agg(
        F.count("*").alias("ids"), F.corr("p_ref", "p_mode").alias("rho"),
        F.stddev_pop("p_ref").alias("s_ref"), F.stddev_pop("p_mode").alias("s_mode"),
    )
    listed = _mode_table(mode_ranks.sparkSession, others)
    return listed.join(stats, "mode", "left").select(
        "mode",
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
        F.when((F.col("ids") >= 2) & (F.col("s_ref") > 0) & (F.col("s_mode") > 0), F.col("rho")).alias("rho"),
    )


def rank_histogram(ranks: DataFrame, n: int, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Vertices and rank mass per power of ten of rank / teleport, for
    standard ranks (all at least the teleport value, so buckets start at 0).

    The bucket is found by comparing with exact powers of ten, so a rank equal
    to the teleport value lands in bucket 0 despite rounding in a logarithm."""
    t = (1.0 - damping) / n
    ratio = F.col("rank") / F.lit(t)
    guess = F.floor(F.log10(ratio)).cast("int")
    bucket = (
        F.when(ratio < F.pow(F.lit(10.0), guess), guess - 1)
        .when(ratio >= F.pow(F.lit(10.0), guess + 1), guess + 1)
        .otherwise(guess)
    )
    return ranks.select(bucket.alias("bucket"), "rank").groupBy("bucket").agg(
        F.count("*").alias("vertices"), F.sum("rank").alias("rank_sum")
    )


def rank_invariant_checks(graph: Graph, mode_ranks: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """The laws every run must keep, one row per check with `passed`.

    - normalized_sums_to_vertices: normalized ranks sum to |V| (1e-9 relative)
    - standard_rows_equal_vertices: standard returns |V| rows
    - standard_floor: every standard rank is at least (1-d)/N
    - weights_sum_to_one: edge weights sum to 1 per source (1e-12)
    - dense_rows_equal_n: dense returns N rows
    - sparse_subset_of_vertices: sparse ids are in V
    - self_retaining_covers_range: every id 0..N-1 has a self_retaining rank
    """
    n = graph.vertex_count()
    t = (1.0 - damping) / n if n else 0.0
    v = vertex_ids(graph).agg(F.count("*").alias("v")).first()["v"]
    m = mode_ranks
    per_mode = m.groupBy("mode").agg(
        F.count("*").alias("rows"),
        F.sum("rank").alias("total"),
        F.min("rank").alias("min_rank"),
        F.count_if((F.col("id") >= 0) & (F.col("id") < F.lit(n))).alias("in_range"),
    )
    stats = {r["mode"]: r for r in per_mode.collect()}  # one row per mode
    weights = edge_weights(graph.edges).groupBy("src").agg(F.sum("weight").alias("w"))
    bad_weights = weights.where(F.abs(F.col("w") - 1.0) > 1e-12).limit(1).count()
    outside = m.where(F.col("mode") == "sparse").join(vertex_ids(graph), "id", "left_anti").limit(1).count()

    def get(mode, field, default=0):
        row = stats.get(mode)
        return row[field] if row is not None and row[field] is not None else default

    checks = [
        ("normalized_sums_to_vertices", abs(get("normalized", "total", 0.0) - v) <= 1e-9 * max(v, 1)),
        ("standard_rows_equal_vertices", get("standard", "rows") == v),
        ("standard_floor", get("standard", "min_rank", t) >= t),
        ("weights_sum_to_one", bad_weights == 0),
        ("dense_rows_equal_n", get("dense", "rows") == n),
        ("sparse_subset_of_vertices", outside == 0),
        ("self_retaining_covers_range", get("self_retaining", "in_range") == n),
    ]
    return graph.spark.createDataFrame(checks, "check string, passed boolean")


def rank_suite(graph: Graph, modes: Sequence[str] = MODES, k: int = 3, **options) -> DataFrame:
    """Run several modes on one loaded graph and return the k best ids of
    each: (`mode`, `position`, `id`, `rank`)."""
    mode_ranks = rank_all_modes(graph, modes, **options)
    return top_k_per_key(mode_ranks, ["mode"], k).select("mode", "position", "id", "rank")
