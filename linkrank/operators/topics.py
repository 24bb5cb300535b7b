"""Ranks as seen from chosen articles, and reading lists per topic."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.ordering import top_k_per_key, with_labels
from linkrank.operators.pagerank import DEFAULT_DAMPING, DEFAULT_ITERATIONS, has_many_links, lay_out_graph, linked_ranks, prepare_transitions
from linkrank.operators.snapshots import even_out_rounding
from linkrank.operators.together import long_form
from linkrank.sources.storage import shared_dir

# A word of a title: letters, combining marks and decimal digits.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def ranks_from_seeds(
    edges: DataFrame, seeds: DataFrame, names: Sequence[str], damping: float = DEFAULT_DAMPING, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """(`id`, `*names`): ranks that start at the seeds alone, several at once.

    `seeds` has `id` and a column per ranking with the rank that flows into the
    id at the start and again in every step, null for none. Each step only sends
    on what the one before has brought, and at the end all that reached an id is
    added up. That equals ranking the whole graph with these inflows, but a step
    touches only ids that the seeds reach. Others have no row."""
    shared_dir(edges.sparkSession)
    if names and has_many_links(edges):
        return _seeded_in_blocks(edges, seeds, names, damping, iterations)
    trans = prepare_transitions(edges.select("src", "dst"))
    try:
        waves = [seeds.select("id", *names).checkpoint()]
        for _ in range(iterations):
            sent = linked_ranks(trans, waves[-1], names)
            passed = [F.sum(F.col(name) * F.col("weight") * F.lit(damping)).alias(name) for name in names]
            waves.append(sent.groupBy(F.col("dst").alias("id")).agg(*passed).checkpoint())
    finally:
        trans.release()
    every = waves[0]
    for wave in waves[1:]:
        every = every.unionByName(wave)
    return every.groupBy("id").agg(*[F.sum(name).alias(name) for name in names])


def _seeded_in_blocks(edges: DataFrame, seeds: DataFrame, names: Sequence[str], damping: float, iterations: int) -> DataFrame:
    """`ranks_from_seeds` for a graph with many links."""
    laid_out = lay_out_graph(Graph(seeds.select("id"), edges), 0)
    blocks = laid_out.blocks
    start = laid_out.ids.select("id").join(seeds.select("id", *names), "id", "left").na.fill(0.0, list(names))

    def finish(waves, ids, fixed):
        total = sum(waves)
        return np.where(total > 0, total, np.nan)

    try:
        waves = [blocks.vectors(start, names).checkpoint()]
        for _ in range(iterations):
            waves.append(blocks.step(waves[-1], lambda sums, *_: (damping * sums, []), columns=len(names)).checkpoint())
        return blocks.gather(waves, names, finish).where(F.coalesce(*names).isNotNull()).checkpoint()
    finally:
        laid_out.unpersist()


def topic_reading_lists(
    graph: Graph, topics: Sequence[str], k: int = 10, damping: float = DEFAULT_DAMPING, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """(`topic`, `position`, `id`, `label`, `rank`, `on_topic`): the `k` most
    influential works as seen from the articles with the topic in their title.

    An article is on a topic if one of its records has the topic as a whole word
    in its title, in any case. These articles share the inflow of rank evenly;
    ranks that differ only by rounding are ties, which go to the smaller id. A
    topic that no title names gives no rows. `label` is the id's greatest title,
    null for works without a record."""
    topics = list(dict.fromkeys(topics))
    names = [f"topic{i}" for i in range(len(topics))]
    words = F.regexp_extract_all(F.lower("label"), F.lit(WORD), 1)
    named = graph.vertices.where("label IS NOT NULL").select("id", words.alias("words")).select(
        "id", *[F.array_contains("words", F.lower(F.lit(topic))).alias(name) for topic, name in zip(topics, names, strict=True)]
    )
    on_topic = named.groupBy("id").agg(*[F.max(name).alias(name) for name in names])
    on_topic = on_topic.where(F.greatest(*names, F.lit(False))).checkpoint()
    counts = on_topic.agg(*[F.count_if(name).alias(name) for name in names]).first()
    inflow = [F.when(F.col(name), F.lit((1 - damping) / max(counts[name], 1))).alias(name) for name in names]
    ranks = ranks_from_seeds(graph.edges, on_topic.select("id", *inflow), names, damping, iterations)
    listed = long_form(ranks, {name: F.lit(topic) for topic, name in zip(topics, names, strict=True)}, "topic").where("rank > 0")
    top = with_labels(top_k_per_key(even_out_rounding(listed, "topic"), ["topic"], k), graph.vertices)
    flags = on_topic.select("id", F.array(*[F.when(F.col(name), F.lit(topic)) for topic, name in zip(topics, names, strict=True)]).alias("on"))
    return top.join(flags, "id", "left").select(
        "topic", "position", "id", "label", "rank", F.coalesce(F.exists("on", lambda t: t.isNotNull() & (t == F.col("topic"))), F.lit(False)).alias("on_topic")
    )
