"""Mode comparisons and the invariant gate on graphs built by the tests."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators.compare import (
    compare_modes,
    rank_all_modes,
    rank_invariant_checks,
    rank_mass_summary,
    rank_suite,
)
from linkrank.operators.pagerank import MODES, pagerank

from graphs import EXPECTED, GRAPHS, make_graph


def test_invariants_hold_and_catch_damage(spark):
    n, edges = GRAPHS["undeclared"]
    graph = make_graph(spark, n, edges)
    modes = rank_all_modes(graph)
    checks = {r["check"]: r["passed"] for r in rank_invariant_checks(graph, modes).collect()}
    assert len(checks) == 7 and all(checks.values())
    # Damage made up for the test: drop a dense row and add a sparse id outside V.
    damaged = modes.where(~((F.col("mode") == "dense") & (F.col("id") == 0))).unionByName(
        spark.createDataFrame([("sparse", 12345, 1.0)], "mode string, id long, rank double")
    )
    checks = {r["check"]: r["passed"] for r in rank_invariant_checks(graph, damaged).collect()}
    assert checks["dense_rows_equal_n"] is False
    assert checks["sparse_subset_of_vertices"] is False
    assert checks["standard_floor"] is True


def test_summary_and_side_by_side(spark):
    n, edges = GRAPHS["chain"]
    graph = make_graph(spark, n, edges)
    modes = rank_all_modes(graph)
    summary = {r["mode"]: r for r in rank_mass_summary(modes).collect()}
    assert summary["sparse"]["rows"] == 0 and summary["sparse"]["total"] == 0.0
    assert summary["sparse"]["min_rank"] is None
    assert summary["normalized"]["total"] == pytest.approx(3.0)
    side = {r["id"]: r for r in compare_modes(modes).collect()}
    assert side[2]["standard"] == pytest.approx(EXPECTED[("chain", "standard")][2])
    assert side[2]["sparse"] is None


def test_suite_gives_three_per_mode_or_fewer(spark):
    n, edges = GRAPHS["star"]
    graph = make_graph(spark, n, edges)
    rows = rank_suite(graph, k=3).collect()
    per_mode = {}
    for r in rows:
        per_mode.setdefault(r["mode"], []).append((r["position"], r["id"]))
    assert sorted(per_mode["standard"]) == [(1, 0), (2, 1), (3, 2)]
    assert "sparse" not in per_mode
