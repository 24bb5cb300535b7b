"""Hubs and authorities: articles that cite important works, and works that good
hubs cite."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.blocks import lay_out_links
from linkrank.operators.graph import Graph, vertex_ids
from linkrank.operators.pagerank import Checkpointer, Transitions, has_many_links, prepare_transitions, propagate_step
from linkrank.operators.skew import join_group_values
from linkrank.sources.storage import shared_dir


def _counted_links(edges: DataFrame) -> Transitions:
    """Distinct pairs with their number of edge rows as weight, laid out by `src`."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    fanout = pairs.groupBy("src").agg(F.count("*").alias("fanout"))
    return prepare_transitions(edges, pairs=join_group_values(pairs, fanout, ["src"], "fanout"))


def _scores_in_blocks(graph: Graph, rounds: int) -> DataFrame:
    """`hubs_and_authorities` for a graph with many links, before the division."""
    shared_dir(graph.spark)
    edges = graph.edges.select("src", "dst")
    ids = vertex_ids(graph).persist(StorageLevel.MEMORY_AND_DISK)
    # Both have the same ids in the same blocks, so they take each other's states.
    citing, cited = lay_out_links(ids, edges), lay_out_links(ids, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    summed = lambda sums, *_: (sums, [])
    try:
        hubs = citing.fill(lambda ids, _: np.ones(len(ids)))
        for _ in range(rounds):
            authorities = citing.step(hubs, summed).checkpoint()
            hubs = cited.step(authorities, summed).checkpoint()
        return citing.gather([hubs, authorities], ["hub", "authority"], lambda scores, *_: [s[0] for s in scores]).checkpoint()
    finally:
        for held in (citing, cited):
            held.release()
        ids.unpersist()


def hubs_and_authorities(graph: Graph, rounds: int = 10) -> DataFrame:
    """(`id`, `hub`, `authority`) for every vertex, after one round or more.

    All hub scores start at 1. In each round a vertex's authority becomes the sum
    of the hub scores that cite it, and then its hub score the sum of the new
    authorities that it cites; every edge row counts. At the end each score is
    divided by its sum over all vertices. A score is 0 only for vertices that
    cite nothing (hub) or that nothing cites (authority).

    Both directions of the edges are laid out once, so a round moves only the
    two score tables. The edges of a very long reference list and of a very
    often cited work are split over several tasks."""
    edges = graph.edges.select("src", "dst")
    if has_many_links(edges):
        scores = _scores_in_blocks(graph, rounds)
        totals = scores.agg(F.sum("hub").alias("hub"), F.sum("authority").alias("authority")).first()
        return scores.select("id", *[(F.col(name) / F.lit(totals[name] or 1.0)).alias(name) for name in ("hub", "authority")])
    ids = vertex_ids(graph)
    citing, cited = _counted_links(edges), _counted_links(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ckpt = Checkpointer(graph.spark, 2)
    hubs, authorities = ids.select("id", F.lit(1.0).alias("rank")), None
    try:
        for step in range(2 * rounds):
            links, scores = (citing, hubs) if step % 2 == 0 else (cited, authorities)
            # The two tables of the last round are both written, as both are returned.
            summed = propagate_step(links, scores).groupBy("id").agg(F.sum("c").alias("rank"))
            summed = ckpt.step(summed, step, step >= 2 * rounds - 2)
            hubs, authorities = (hubs, summed) if step % 2 == 0 else (summed, authorities)
    finally:
        ckpt.release()
        citing.release()
        cited.release()

    def shares(scores: DataFrame, name: str, other: str) -> DataFrame:
        total = scores.agg(F.sum("rank")).first()[0] or 1.0
        return scores.select("id", (F.col("rank") / F.lit(total)).alias(name), F.lit(0.0).alias(other))

    zeros = ids.select("id", F.lit(0.0).alias("hub"), F.lit(0.0).alias("authority"))
    every = zeros.unionByName(shares(hubs, "hub", "authority")).unionByName(shares(authorities, "authority", "hub"))
    return every.groupBy("id").agg(F.sum("hub").alias("hub"), F.sum("authority").alias("authority"))
