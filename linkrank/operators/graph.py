"""The citation graph and the per-vertex tables derived from it.

A `Graph` is a pair of DataFrames: declared vertex records (`id`, `label`) and
edge records (`src`, `dst`). Repeated vertex records, parallel edges and
self-loops are data, not noise: every vertex record counts in N and every edge
record counts in its source's out-degree. Optional key columns (for example a
file name or a snapshot month) hold several independent graphs in the same
tables; every operator here groups by them, so no value crosses graphs.

The vertex set V is every declared id plus every edge endpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.skew import join_group_values


@dataclass(frozen=True)
class Graph:
    """Vertex records (`*keys, id, label`) and edge records (`*keys, src, dst`)."""

    vertices: DataFrame
    edges: DataFrame
    keys: tuple[str, ...] = field(default=())

    @property
    def spark(self):
        return self.edges.sparkSession

    def vertex_count(self) -> int:
        """N: the number of vertex records, repeats included (unkeyed graphs)."""
        if self.keys:
            raise ValueError("a keyed graph has one vertex count per key; use vertex_counts()")
        return self.vertices.count()

    def vertex_counts(self) -> DataFrame:
        """N per key: (`*keys`, `n`)."""
        return self.vertices.groupBy(*self.keys).agg(F.count("*").alias("n"))


def graph_from_tables(articles: DataFrame, citations: DataFrame) -> Graph:
    """The corpus graph of typed `articles(article_id, title)` and
    `citations(src, dst, ...)` tables."""
    return Graph(
        vertices=articles.select(F.col("article_id").alias("id"), F.col("title").alias("label")),
        edges=citations.select("src", "dst"),
    )


def _endpoint_ids(graph: Graph) -> DataFrame:
    k = list(graph.keys)
    return (
        graph.vertices.select(*k, "id")
        .unionByName(graph.edges.select(*k, F.col("src").alias("id")))
        .unionByName(graph.edges.select(*k, F.col("dst").alias("id")))
    )


def vertex_ids(graph: Graph) -> DataFrame:
    """V: one row per distinct id among vertex records and edge endpoints.
    Partial aggregation collapses heavily cited ids before the shuffle."""
    return _endpoint_ids(graph).distinct()


def build_graph(graph: Graph) -> DataFrame:
    """One row per id in V with its label: the greatest non-null label among
    that id's records (binary, code-point order), null for an id with no
    record or only null labels."""
    k = list(graph.keys)
    labels = graph.vertices.select(*k, "id", "label")
    ends = (
        graph.edges.select(*k, F.col("src").alias("id"))
        .unionByName(graph.edges.select(*k, F.col("dst").alias("id")))
        .withColumn("label", F.lit(None).cast("string"))
    )
    return labels.unionByName(ends).groupBy(*k, "id").agg(F.max("label").alias("label"))


def graph_counts(graph: Graph) -> DataFrame:
    """Vertex records and edge records as read, one row (per key)."""
    k = list(graph.keys)
    v = graph.vertices.groupBy(*k).agg(F.count("*").alias("vertex_rows"))
    e = graph.edges.groupBy(*k).agg(F.count("*").alias("edge_rows"))
    if not k:
        return v.crossJoin(e)
    return v.join(e, k, "full").na.fill(0, ["vertex_rows", "edge_rows"])


def source_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(`*keys`, `src`, `out_degree`) for every id with at least one edge row."""
    return edges.groupBy(*keys, "src").agg(F.count("*").alias("out_degree"))


def out_degrees(graph: Graph) -> DataFrame:
    """Out-degree of every id in V, counting every edge row; 0 for ids that
    cite nothing."""
    k = list(graph.keys)
    zeros = _endpoint_ids(graph).select(*k, "id", F.lit(0).alias("one"))
    ones = graph.edges.select(*k, F.col("src").alias("id"), F.lit(1).alias("one"))
    return zeros.unionByName(ones).groupBy(*k, "id").agg(F.sum("one").cast("bigint").alias("out_degree"))


def citation_counts(graph: Graph) -> DataFrame:
    """In-degree (edge rows received) and distinct citing ids of every id in V;
    both 0 for uncited ids.

    Distinct citers are counted on (dst, src) pairs collapsed by a first
    aggregation, so a heavily cited id never needs one task to hold its
    citers."""
    k = list(graph.keys)
    pairs = graph.edges.groupBy(*k, "dst", "src").agg(F.count("*").alias("rows"))
    cited = pairs.groupBy(*k, F.col("dst").alias("id")).agg(
        F.sum("rows").alias("in_degree"), F.count("*").alias("distinct_citers")
    )
    ids = vertex_ids(graph)
    return (
        ids.join(cited, [*k, "id"], "left")
        .select(
            *k,
            "id",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("distinct_citers", F.lit(0)).cast("bigint").alias("distinct_citers"),
        )
    )


def edge_weights(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every edge row with `weight` = 1 / out-degree of its source. Parallel
    edges and self-loops keep one row each, so a source's weights sum to 1."""
    deg = source_degrees(edges, keys)
    return join_group_values(edges.select(*keys, "src", "dst"), deg, [*keys, "src"], "out_degree").select(
        *keys, "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight")
    )


def with_self_links(weighted_edges: DataFrame, n: int) -> DataFrame:
    """Append a link `v -> v` of weight 1 for every id in 0..n-1. Existing
    weights are unchanged, so out-degrees ignore the added rows."""
    spark = weighted_edges.sparkSession
    links = spark.range(n).select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(1.0).alias("weight"))
    return weighted_edges.select("src", "dst", "weight").unionByName(links)


def adjacency_lists(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Successors of every source, one element per edge row, ascending.

    The output holds a source's whole list in one row, so its size is bounded
    by the largest out-degree; the ranking loop never builds these lists and
    works on flat edge rows instead."""
    return edges.groupBy(*keys, "src").agg(F.sort_array(F.collect_list("dst")).alias("successors"))
