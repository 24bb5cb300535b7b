"""Approximate statistics stay within their stated error bounds of the exact
values computed on the same tables."""

import math

from pyspark.sql import functions as F

from linkrank.operators import approx
from linkrank.operators.graph import vertex_ids
from linkrank.operators.pagerank import pagerank
from linkrank.sources.tables import load_corpus, read_table


def test_rank_quantiles_are_close_in_position(spark, small_dir):
    ranks = pagerank(load_corpus(spark, small_dir), "standard")
    values = sorted(r["rank"] for r in ranks.collect())
    n = len(values)
    for row in approx.approx_rank_quantiles(ranks).collect():
        target = math.ceil(row["q"] * n)
        positions = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert positions, row
        assert min(abs(p - target) for p in positions) <= 0.001 * n + 1


def test_distinct_citers(spark, small_dir):
    cit = read_table(spark, small_dir, "citations")
    exact = {r["dst"]: r["n"] for r in cit.groupBy("dst").agg(F.countDistinct("src").alias("n")).collect()}
    got = {r["dst"]: r["estimate"] for r in approx.approx_distinct_citers(cit.unionByName(cit)).collect()}
    assert set(got) == set(exact)
    good = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] + 1 for d in exact)
    assert good >= 0.99 * len(exact) and min(got.values()) >= 1


def test_heavy_cited(spark, small_dir):
    cit = read_table(spark, small_dir, "citations")
    e = cit.count()
    exact = {r["dst"]: r["n"] for r in cit.groupBy("dst").agg(F.count("*").alias("n")).collect()}
    got = {r["dst"]: r["estimate"] for r in approx.heavy_cited(cit).collect()}
    assert {d for d, n in exact.items() if n >= 0.01 * e} <= set(got)
    assert all(exact[d] >= 0.009 * e and abs(got[d] - exact[d]) <= 0.001 * e for d in got)


def test_vertex_count(spark, small_dir):
    graph = load_corpus(spark, small_dir)
    row = approx.approx_vertex_count(graph).first()
    assert abs(row["vertices"] - vertex_ids(graph).count()) <= 0.02 * vertex_ids(graph).count()
    citing = graph.edges.select("src").distinct().count()
    assert abs(row["citing"] - citing) <= 0.02 * citing
    assert row["edge_rows"] == graph.edges.count()
