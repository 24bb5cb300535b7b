"""Shape and data-quality checks of a citation graph: the irregularities that
make the ranking modes differ (dangling and uncited vertices, undeclared
endpoints, repeated ids, a non-dense id range) and the degree skew that
drives partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, citation_counts, out_degrees, vertex_ids
from linkrank.operators.ordering import ordered_positions, top_k, with_labels


def _declared_ids(graph: Graph) -> DataFrame:
    return graph.vertices.select(*graph.keys, "id").distinct()


def dangling_vertices(graph: Graph) -> DataFrame:
    """Ids in V that cite nothing, with `has_record` = the id has a vertex
    record. Their rank mass leaks out of every mode each step."""
    k = list(graph.keys)
    citing = graph.edges.select(*k, F.col("src").alias("id")).distinct()
    declared = _declared_ids(graph).withColumn("has_record", F.lit(True))
    return (
        vertex_ids(graph)
        .join(citing, [*k, "id"], "left_anti")
        .join(declared, [*k, "id"], "left")
        .select(*k, "id", F.coalesce("has_record", F.lit(False)).alias("has_record"))
    )


def uncited_vertices(graph: Graph) -> DataFrame:
    """Declared ids that no edge points to (a self-citation counts as cited),
    with their out-degree and whether they are isolated."""
    k = list(graph.keys)
    cited = graph.edges.select(*k, F.col("dst").alias("id")).distinct()
    deg = graph.edges.groupBy(*k, F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    return (
        _declared_ids(graph)
        .join(cited, [*k, "id"], "left_anti")
        .join(deg, [*k, "id"], "left")
        .select(
            *k,
            "id",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            (F.coalesce("out_degree", F.lit(0)) == 0).alias("isolated"),
        )
    )


def undeclared_endpoints(graph: Graph, n: int) -> DataFrame:
    """Edge endpoints without a vertex record: rows citing them, rows they
    cite, and whether they fall inside the dense range 0..n-1."""
    ends = graph.edges.select(F.col("dst").alias("id"), F.lit(1).alias("as_dst"), F.lit(0).alias("as_src")).unionByName(
        graph.edges.select(F.col("src").alias("id"), F.lit(0).alias("as_dst"), F.lit(1).alias("as_src"))
    )
    counted = ends.groupBy("id").agg(F.sum("as_dst").alias("as_dst"), F.sum("as_src").alias("as_src"))
    return counted.join(_declared_ids(graph), "id", "left_anti").select(
        "id",
        F.col("as_dst").cast("bigint"),
        F.col("as_src").cast("bigint"),
        ((F.col("id") >= 0) & (F.col("id") < F.lit(n))).alias("in_dense_range"),
    )


def dense_id_check(graph: Graph) -> DataFrame:
    """One row testing whether declared ids are exactly 0..N-1, and counting
    the edges that would make dense mode fail."""
    v = graph.vertices.select("id")
    n_col = F.col("n")
    stats = v.agg(F.count("*").alias("n"))
    ids = v.distinct().crossJoin(F.broadcast(stats))
    id_stats = ids.agg(
        F.count("*").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_if((F.col("id") >= 0) & (F.col("id") < n_col)).alias("in_range"),
        F.first("n").alias("n_seen"),
    )
    outside = (
        graph.edges.crossJoin(F.broadcast(stats))
        .where(((F.col("src") < 0) | (F.col("src") >= n_col)) & (F.col("dst") >= 0) & (F.col("dst") < n_col))
        .agg(F.count("*").alias("edges_into_range_from_outside"))
    )
    row = stats.crossJoin(id_stats).crossJoin(outside)
    missing = (F.col("n") - F.col("in_range")).cast("bigint")
    out_of_range = (F.col("distinct_ids") - F.col("in_range")).cast("bigint")
    return row.select(
        F.col("n").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        "min_id",
        "max_id",
        missing.alias("missing_in_range"),
        out_of_range.alias("out_of_range"),
        F.col("edges_into_range_from_outside").cast("bigint"),
        ((missing == 0) & (out_of_range == 0)).alias("holds"),
    )


def reindex_dense_ids(graph: Graph) -> DataFrame:
    """Map every id in V to `dense_id` = the number of smaller ids in V, so ids
    keep their order and run from 0 to |V|-1 without gaps."""
    ids = vertex_ids(graph)
    return ordered_positions(ids, [F.col("id").asc()], name="pos").select(
        "id", (F.col("pos") - 1).alias("dense_id")
    )


def remap_edges(edges: DataFrame, id_map: DataFrame) -> DataFrame:
    """Edge rows with both endpoints replaced by their dense ids."""
    src_map = id_map.select(F.col("id").alias("src"), F.col("dense_id").alias("new_src"))
    dst_map = id_map.select(F.col("id").alias("dst"), F.col("dense_id").alias("new_dst"))
    return (
        edges.join(src_map, "src")
        .join(dst_map, "dst")
        .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Number of vertices in V with each in-degree and each out-degree, zero
    included."""
    ins = citation_counts(graph).select(F.lit("in").alias("direction"), F.col("in_degree").alias("degree"))
    outs = out_degrees(graph).select(F.lit("out").alias("direction"), F.col("out_degree").alias("degree"))
    return ins.unionByName(outs).groupBy("direction", "degree").agg(F.count("*").alias("vertices"))


def hub_sources(graph: Graph, k: int = 10) -> DataFrame:
    """The k ids with the most edge rows, with their distinct targets and
    label; ties by smaller id."""
    pairs = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("rows"))
    per_src = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("rows").cast("bigint").alias("out_degree"), F.count("*").alias("distinct_targets")
    )
    top = top_k(per_src, k, score="out_degree")
    return with_labels(top, graph.vertices).select(
        "position", "id", "label", "out_degree", F.col("distinct_targets").cast("bigint")
    )


def most_cited(graph: Graph, k: int = 10) -> DataFrame:
    """The k ids with the most edge rows pointing at them, with their label;
    ties by smaller id."""
    cited = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    top = top_k(cited, k, score="in_degree")
    return with_labels(top, graph.vertices).select("position", "id", "label", "in_degree")


def graph_shape(graph: Graph) -> DataFrame:
    """Per key: vertex records, distinct declared ids, edge rows, self-loops,
    repeated edge rows, undeclared endpoints, dangling vertices (declared or
    endpoint, no out-edge) and uncited declared ids."""
    k = list(graph.keys)
    counts = graph.vertices.groupBy(*k).agg(F.count("*").alias("n"))
    declared = _declared_ids(graph)
    distinct_ids = declared.groupBy(*k).agg(F.count("*").alias("distinct_ids"))
    pairs = graph.edges.groupBy(*k, "src", "dst").agg(F.count("*").alias("rows"))
    edge_stats = pairs.groupBy(*k).agg(
        F.sum("rows").alias("edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("rows")).otherwise(0)).alias("self_loops"),
        (F.sum("rows") - F.count("*")).alias("repeated_edges"),
    )
    ends = (
        graph.edges.select(*k, F.col("src").alias("id"))
        .unionByName(graph.edges.select(*k, F.col("dst").alias("id")))
        .distinct()
    )
    undeclared = ends.join(declared, [*k, "id"], "left_anti").groupBy(*k).agg(F.count("*").alias("undeclared"))
    dangling = dangling_vertices(graph).groupBy(*k).agg(F.count("*").alias("dangling"))
    uncited = uncited_vertices(graph).groupBy(*k).agg(F.count("*").alias("uncited"))
    out = counts
    for part in (distinct_ids, edge_stats, undeclared, dangling, uncited):
        out = out.join(part, k, "full") if k else out.crossJoin(part)
    metrics = ["n", "distinct_ids", "edges", "self_loops", "repeated_edges", "undeclared", "dangling", "uncited"]
    return out.select(*k, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in metrics])
