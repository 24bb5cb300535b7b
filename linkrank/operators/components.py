"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.skew import MIN_HOT_ROWS, join_group_values
from linkrank.sources.storage import shared_dir


def _towards_least(links: DataFrame, min_hot_rows: int) -> DataFrame:
    """`links` (`id`, `other`) with the least id among each id, and its others."""
    least = links.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("least"), F.count("*").alias("_rows"))
    return join_group_values(links, least, ["id"], "_rows", min_hot_rows)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """(`id`, `component`) for every id that some edge joins to another id;
    `component` is the least id reachable from it.

    Self-links and nulls count as no edge, so an id without other neighbours
    has no row. Edges are redirected to the least neighbour, first from the
    greater and then from the smaller side, until every component is a star
    around its least id. That takes a number of steps that grows with the
    logarithm of the graph, also on long chains. Each step is written to the
    checkpoint folder, which keeps plans short and survives lost executors.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col(src).cast("bigint"), F.col(dst).cast("bigint")
    links = (
        edges.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("other"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    known = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("id"), F.col("id").alias("other")))
        larger = (
            _towards_least(both, min_hot_rows)
            .where(F.col("other") > F.col("id"))
            .select(F.col("other").alias("id"), F.col("least").alias("other"))
            .distinct()
            .checkpoint()
        )
        smaller = _towards_least(larger, min_hot_rows)
        links = (
            smaller.select(F.explode(F.array(F.struct("id", "least"), F.struct(F.col("other").alias("id"), "least"))).alias("link"))
            .select("link.id", F.col("link.least").alias("other"))
            .where(F.col("id") != F.col("other"))
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = links.select(F.col("other").alias("id")).distinct().withColumn("component", F.col("id"))
    return roots.unionByName(links.select("id", F.col("other").alias("component")))
