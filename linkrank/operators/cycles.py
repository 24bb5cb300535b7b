"""Circles of citations: strongly connected groups of a directed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.blocks import LinkBlocks, lay_out_links
from linkrank.operators.ordering import ordered_positions
from linkrank.operators.pagerank import Transitions, has_many_links, linked_ranks, prepare_transitions
from linkrank.operators.skew import MIN_HOT_ROWS, join_group_values
from linkrank.sources.storage import shared_dir

HOPS = 3


def _numbered_links(edges: DataFrame, min_hot_rows: int) -> tuple[DataFrame, DataFrame]:
    """Distinct links between ids that cite and are cited, with numbers for ids,
    and the table of (`id`, `number`). The best connected id has number 1."""
    pairs = edges.where("src IS NOT NULL AND dst IS NOT NULL AND src != dst").select("src", "dst").distinct().checkpoint()
    citing = pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("cites"))
    cited = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("cited"))
    numbers = ordered_positions(citing.join(cited, "id"), [F.least("cites", "cited").desc(), F.col("id").asc()], name="number").checkpoint()
    for end, rows in (("src", "cites"), ("dst", "cited")):
        values = numbers.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number"), rows)
        pairs = join_group_values(pairs, values, [end], rows, min_hot_rows)
    return pairs.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")).checkpoint(), numbers.select("id", "number")


def _least_reaching(links: Transitions, ids: DataFrame, name: str) -> DataFrame:
    """(`id`, `name`): the least id from which the links lead to each id, itself
    included. Every id must have a link to itself."""
    found = ids.select("id", F.col("id").alias("least"))
    while True:
        for _ in range(HOPS):
            found = linked_ranks(links, found, ["least"]).groupBy(F.col("dst").alias("id")).agg(
                F.min("least").alias("least"), F.min(F.when(F.col("src") == F.col("dst"), F.col("least"))).alias("before")
            )
        found = found.checkpoint()
        if found.where("least < before").isEmpty():
            return found.select("id", F.col("least").alias(name))


def _least_in_blocks(blocks: LinkBlocks, numbers: DataFrame) -> DataFrame:
    """The state with the least number from which the links lead to each id."""

    def update(least, ids, fixed, before):
        new = np.minimum(least, before)
        return new, [float(np.count_nonzero(new < before))]

    while True:
        for _ in range(HOPS):
            numbers = blocks.step(numbers, update, before=True, least=True)
        numbers = numbers.checkpoint()
        if numbers.where(F.get("stats", F.lit(0)) > 0).isEmpty():
            return numbers


def _search_in_blocks(edges: DataFrame, min_hot_rows: int) -> tuple[DataFrame, DataFrame]:
    """One search of `citation_circles` in a graph with many links: the groups it
    settles and the links that are left."""
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL AND src != dst").select("src", "dst")
    ends = F.array(*[F.struct(F.col(end).alias("id"), F.lit(int(end == "src")).alias("cites"), F.lit(int(end == "dst")).alias("cited")) for end in ("src", "dst")])
    degrees = edges.select(F.explode(ends).alias("end")).groupBy("end.id").agg(F.sum("end.cites").alias("cites"), F.sum("end.cited").alias("cited"))
    ids = ordered_positions(degrees, [F.least("cites", "cited").desc(), F.col("id").asc()], name="number").select("id", "number", "cites", "cited").checkpoint()
    forward, back = lay_out_links(ids, edges, ids), lay_out_links(ids, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    try:
        numbers = forward.fill(lambda _, fixed: fixed[0])
        found = [_least_in_blocks(forward, numbers), _least_in_blocks(back, numbers)]
        columns = ["above", "below", "cites", "cited"]
        known = forward.gather(found, columns, lambda least, _, fixed: [least[0][0], least[1][0], *fixed[1:]]).checkpoint()
    finally:
        forward.release()
        back.release()
    settled = known.where("above = below").select("id", F.col("above").alias("group"))
    groups = settled.groupBy("group").agg(F.min("id").alias("circle"), F.count("*").alias("articles")).where("articles > 1")
    circles = join_group_values(settled, groups, ["group"], "articles", min_hot_rows).select("id", "circle", "articles").checkpoint()
    # Both ends of a link stay only if they agree.
    open_ids = known.where("above != below AND cites > 0 AND cited > 0").checkpoint()
    left = edges
    for end, rows in (("src", "cites"), ("dst", "cited")):
        values = open_ids.select(F.col("id").alias(end), F.struct("above", "below").alias(f"{end}_end"), rows)
        left = join_group_values(left, values, [end], rows, min_hot_rows).drop(rows)
    return circles, left.where("src_end = dst_end").select("src", "dst").checkpoint()


def citation_circles(edges: DataFrame, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """(`id`, `circle`, `articles`) for every id that can reach another id along
    `edges` (`src`, `dst`) and be reached from it in turn.

    `circle` is the least id of the group in which all reach each other, and
    `articles` its number of ids. Repeated edges, edges from an id to itself and
    edges with a null end change nothing.

    Ids are numbered from the best connected on. Each id learns the least number
    that leads to it and the least that it leads to. If these are the same, that
    number names its group. Ids of one group agree in both, so links between ids
    that differ are cut, and the rest is searched again. The first search settles
    the group around the hubs, usually by far the largest. A search takes as many
    steps as the longest of the shortest chains has links, so that a single
    circle of a million links would be slow."""
    shared_dir(edges.sparkSession)
    if has_many_links(edges):
        circles, left = _search_in_blocks(edges, min_hot_rows)
        return circles if left.isEmpty() else circles.unionByName(citation_circles(left, min_hot_rows))
    links, numbers = _numbered_links(edges, min_hot_rows)
    settled = links.select(F.col("src").alias("number"), F.col("src").alias("group")).limit(0)
    while not links.isEmpty():
        ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().checkpoint()
        itself = ids.withColumn("weight", F.lit(0.0))
        forward = prepare_transitions(links, self_pairs=itself)
        back = prepare_transitions(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), self_pairs=itself)
        try:
            known = _least_reaching(forward, ids, "above").join(_least_reaching(back, ids, "below"), "id").checkpoint()
            settled = settled.unionByName(known.where("above = below").select(F.col("id").alias("number"), F.col("above").alias("group")))
            # Both ends of a link stay only if they agree.
            open_ids = known.where("above != below")
            left = linked_ranks(forward, open_ids, ["above", "below"]).where("src != dst").select("src", "dst", "above", "below").checkpoint()
        finally:
            forward.release()
            back.release()
        ends = open_ids.select(F.col("id").alias("dst"), F.struct("above", "below").alias("end"))
        ends = left.groupBy("dst").agg(F.count("*").alias("rows")).join(ends, "dst")
        links = join_group_values(left, ends, ["dst"], "rows", min_hot_rows).where(F.struct("above", "below") == F.col("end")).select("src", "dst").checkpoint()
    members = numbers.join(settled, "number").select("id", "group").checkpoint()
    groups = members.groupBy("group").agg(F.min("id").alias("circle"), F.count("*").alias("articles")).where("articles > 1")
    return join_group_values(members, groups, ["group"], "articles", min_hot_rows).select("id", "circle", "articles")
