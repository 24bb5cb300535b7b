"""Rankings of graphs with many links, which are laid out in blocks."""

import random

import pytest
from pyspark.sql import functions as F

from graphs import make_graph
from linkrank.operators import cycles, hits, pagerank as p, topics
from linkrank.operators.blocks import lay_out_links


@pytest.fixture(scope="module")
def graph(spark):
    rng = random.Random(5)
    # Id 3 cites far more than all others, and id 7 is cited by most.
    edges = [(rng.randrange(30), rng.choice([7, rng.randrange(34)])) for _ in range(90)] + [(3, i) for i in range(34)] * 2
    graph = make_graph(spark, 31, edges)
    return type(graph)(graph.vertices.persist(), graph.edges.persist())


def ranks(df):
    return {row["id"]: row["rank"] for row in df.collect()}


@pytest.mark.parametrize("mode", p.MODES)
def test_blocks_give_the_same_ranks(graph, mode, monkeypatch):
    expected = ranks(p.pagerank(graph, mode, iterations=3))
    monkeypatch.setattr(p, "MANY_LINKS", 0)
    assert ranks(p.pagerank(graph, mode, iterations=3, hot_threshold=30)) == pytest.approx(expected, rel=1e-12)


def test_blocks_converge_to_the_same_ranks(graph, monkeypatch):
    expected = ranks(p.pagerank_until_converged(graph, damping=0.2))
    monkeypatch.setattr(p, "MANY_LINKS", 0)
    assert ranks(p.pagerank_until_converged(graph, damping=0.2, hot_threshold=30)) == pytest.approx(expected, rel=1e-10)


def test_a_block_sends_one_sum_per_target_and_splits_a_source_with_many_links(spark):
    many = spark.range(1, 400).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"), F.lit(0.5).alias("weight"))
    cited = many.select(F.col("dst").alias("src"), F.lit(0).cast("long").alias("dst"), "weight")
    blocks = lay_out_links(spark.range(400), many.unionByName(cited), block_links=100)
    assert max(map(len, blocks.pieces)) > 1
    sent = blocks.cells.select(F.sum(F.length("targets") / 8)).first()[0]
    assert 399 < sent <= 399 + sum(map(len, blocks.pieces))
    state = blocks.step(blocks.vectors(spark.range(400).select("id", F.lit(1.0).alias("rank")), ["rank"]), lambda sums, *_: (sums, []))
    assert ranks(blocks.rows(state, ["rank"])) == {0: 199.5} | dict.fromkeys(range(1, 400), 0.5)
    blocks.release()


def test_blocks_give_the_same_hubs_and_authorities(graph, monkeypatch):
    scores = lambda: {row["id"]: pytest.approx((row["hub"], row["authority"]), rel=1e-10) for row in hits.hubs_and_authorities(graph, 2).collect()}
    expected = scores()
    monkeypatch.setattr(p, "MANY_LINKS", 0)
    monkeypatch.setattr(hits, "prepare_transitions", None)
    found = {row["id"]: (row["hub"], row["authority"]) for row in hits.hubs_and_authorities(graph, 2).collect()}
    assert found == expected


def test_blocks_find_the_same_circles(spark, monkeypatch):
    # Three circles apart, with ways in and out, which one search finds.
    edges = [(i, (i + 1) % 9) for i in range(9)] * 2 + [(20, 21), (21, 22), (22, 20), (30, 0), (21, 40), (50, 51), (51, 50), (7, 7), (None, 3)]
    table = spark.createDataFrame(edges, "src long, dst long")
    expected = {(i, 0, 9) for i in range(9)} | {(i, 20, 3) for i in (20, 21, 22)} | {(50, 50, 2), (51, 50, 2)}
    monkeypatch.setattr(p, "MANY_LINKS", 20)
    monkeypatch.setattr(cycles, "prepare_transitions", None)
    assert {tuple(row) for row in cycles.citation_circles(table).collect()} == expected


def test_blocks_leave_links_for_another_search(spark, monkeypatch):
    # 10 and 11 cite each other between two larger circles, as do 12 and 13.
    larger = [(a, b) for start in (0, 20) for a in range(start, start + 4) for b in range(start, start + 4)]
    edges = larger + [(0, 10), (10, 11), (11, 10), (11, 12), (12, 13), (13, 12), (13, 20)]
    table = spark.createDataFrame(edges, "src long, dst long")
    monkeypatch.setattr(p, "MANY_LINKS", 20)
    circles, left = cycles._search_in_blocks(table, 2)
    assert {(10, 11), (11, 10), (12, 13), (13, 12)} <= {tuple(row) for row in left.collect()} < set(edges)
    found = {tuple(row) for row in cycles.citation_circles(table).collect()}
    assert found == {(i, s, 4) for s in (0, 20) for i in range(s, s + 4)} | {(10, 10, 2), (11, 10, 2), (12, 12, 2), (13, 12, 2)}


def test_blocks_give_the_same_ranks_from_seeds(graph, monkeypatch):
    seeds = graph.spark.createDataFrame([(3, 0.1, None), (5, 0.2, 0.3), (99, None, 0.4)], "id long, a double, b double")
    listed = lambda: {row["id"]: (row["a"] or 0.0, row["b"] or 0.0) for row in topics.ranks_from_seeds(graph.edges, seeds, ["a", "b"], iterations=3).collect()}
    expected = listed()
    monkeypatch.setattr(p, "MANY_LINKS", 0)
    monkeypatch.setattr(topics, "prepare_transitions", None)
    assert listed() == {i: pytest.approx(both, rel=1e-12) for i, both in expected.items()}
