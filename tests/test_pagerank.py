import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import pagerank as pagerank_module
from linkrank.operators.graph import Graph
from linkrank.operators.ordering import sort_ranks, top_k, top_k_per_key, with_labels
from linkrank.operators.pagerank import MODES, pagerank, pagerank_textbook, pagerank_until_converged

from graphs import EXPECTED, GRAPHS, brute_force, make_graph


def as_dict(df):
    return {r["id"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_golden_ranks(spark, name):
    n, edges = GRAPHS[name]
    graph = make_graph(spark, n, edges)
    for mode in MODES:
        got = as_dict(pagerank(graph, mode))
        want = EXPECTED[(name, mode)]
        assert set(got) == set(want), (name, mode)
        for v, x in want.items():
            assert got[v] == pytest.approx(x, abs=1e-9), (name, mode, v)


def test_hot_sources_are_split_without_changing_ranks(spark):
    n, edges = GRAPHS["mixed"]
    graph = make_graph(spark, n, edges)
    for mode in MODES:
        plain = as_dict(pagerank(graph, mode))
        salted = as_dict(pagerank(graph, mode, hot_threshold=1))
        assert set(plain) == set(salted)
        for v in plain:
            assert salted[v] == pytest.approx(plain[v], rel=1e-12)


def test_random_multigraphs_match_brute_force(spark):
    rng = random.Random(7)
    for trial in range(3):
        n = rng.randint(3, 12)
        edges = [(rng.randint(0, n + 2), rng.randint(0, n + 3)) for _ in range(rng.randint(0, 40))]
        edges += [edges[0]] * 3 if edges else []  # parallel edges
        edges += [(1, 1)]  # a self-loop
        # The dense mode refuses edges from outside 0..N-1 into the range.
        dense_ok = not any((s >= n) and (t < n) for s, t in edges)
        graph = make_graph(spark, n, edges)
        for mode in MODES:
            if mode == "dense" and not dense_ok:
                with pytest.raises(ValueError):
                    pagerank(graph, mode)
                continue
            got = as_dict(pagerank(graph, mode, hot_threshold=3 if trial == 1 else None))
            want = brute_force(n, range(n), edges, mode)
            assert set(got) == set(want), (trial, mode)
            for v in want:
                assert got[v] == pytest.approx(want[v], rel=1e-9, abs=1e-12), (trial, mode, v)


def test_repeated_vertex_records_raise_n(spark):
    vertices = spark.createDataFrame([(0, "a"), (0, "A"), (1, "b")], "id long, label string")
    edges = spark.createDataFrame([(0, 1)], "src long, dst long")
    got = as_dict(pagerank(Graph(vertices, edges), "standard"))
    assert got[0] == pytest.approx(0.05)
    assert got[1] == pytest.approx(0.05 + 0.85 * 0.05)


def test_keyed_graphs_do_not_share_rank(spark):
    rows = []
    for key, (n, edges) in [("a", GRAPHS["mixed"]), ("b", GRAPHS["cycle"])]:
        rows.append((key, n, edges))
    vertices = spark.createDataFrame(
        [(k, i, f"p{i}") for k, n, _ in rows for i in range(n)], "g string, id long, label string"
    )
    edges = spark.createDataFrame([(k, s, t) for k, _, e in rows for s, t in e], "g string, src long, dst long")
    graph = Graph(vertices, edges, ("g",))
    for mode in MODES:
        got = {(r["g"], r["id"]): r["rank"] for r in pagerank(graph, mode).collect()}
        for key, name in [("a", "mixed"), ("b", "cycle")]:
            want = EXPECTED[(name, mode)]
            assert {i for g, i in got if g == key} == set(want), (mode, key)
            for v, x in want.items():
                assert got[(key, v)] == pytest.approx(x, abs=1e-9)


def test_dense_mode_rejects_edges_into_range_from_outside(spark):
    graph = make_graph(spark, 2, [(5, 1)])
    with pytest.raises(ValueError):
        pagerank(graph, "dense")


def test_empty_graph_is_an_error_for_modes_using_n(spark):
    graph = make_graph(spark, 0, [])
    with pytest.raises(ValueError):
        pagerank(graph, "standard")


def test_top_k_labeled_uses_the_ranked_ids_title(spark):
    n, edges = GRAPHS["mixed"]
    graph = make_graph(spark, n, edges)
    top = with_labels(top_k(pagerank(graph, "standard"), 3), graph.vertices).orderBy("position").collect()
    assert [r["id"] for r in top] == [2, 1, 0]
    assert [r["label"] for r in top] == ["paper 2", "paper 1", "paper 0"]
    assert [r["position"] for r in top] == [1, 2, 3]


def test_top_k_returns_fewer_rows_when_fewer_exist(spark):
    graph = make_graph(spark, 2, [(0, 1)])
    assert top_k(pagerank(graph, "standard"), 3).count() == 2


def test_sort_ranks_gives_consecutive_positions_with_id_ties(spark):
    n, edges = GRAPHS["mixed"]
    ranks = pagerank(make_graph(spark, n, edges), "standard").repartition(3)
    rows = sorted(sort_ranks(ranks).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, 8))
    assert [r["id"] for r in rows] == [2, 1, 0, 3, 5, 4, 6]


def test_top_k_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 2, 0.5), ("a", 3, 0.9), ("b", 4, 0.1)], "k string, id long, rank double"
    )
    got = {(r["k"], r["position"]): r["id"] for r in top_k_per_key(df, ["k"], 2).collect()}
    assert got == {("a", 1): 3, ("a", 2): 1, ("b", 1): 4}


def test_converged_ranks_solve_the_fixed_point(spark):
    n, edges = GRAPHS["mixed"]
    graph = make_graph(spark, n, edges)
    rows = pagerank_until_converged(graph).collect()
    r = {x["id"]: x["rank"] for x in rows}
    steps = {x["steps"] for x in rows}
    assert len(steps) == 1 and 10 < steps.pop() < 1000
    want = brute_force(n, range(n), edges, "standard", steps=400)
    for v in want:
        assert r[v] == pytest.approx(want[v], rel=1e-10)


def test_textbook_ranks_sum_to_one(spark):
    n, edges = GRAPHS["mixed"]
    graph = make_graph(spark, n, edges)
    r = as_dict(pagerank_textbook(graph))
    assert sum(r.values()) == pytest.approx(1.0, abs=1e-9)
    # Fixed point check: spread dangling rank evenly over all vertices.
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    m = len(r)
    dangling = sum(x for v, x in r.items() if v not in out)
    for v in r:
        incoming = sum(r[s] / out[s] for s, t in edges if t == v)
        assert r[v] == pytest.approx(0.15 / m + 0.85 * (incoming + dangling / m), rel=1e-9)


def test_row_order_and_partitions_change_nothing(spark):
    rng = random.Random(11)
    n = 20
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(80)]
    graph = make_graph(spark, n, edges)
    shuffled = Graph(
        graph.vertices.orderBy(F.rand(3)).repartition(3),
        graph.edges.orderBy(F.rand(5)).repartition(5),
    )
    for mode in MODES:
        a, b = as_dict(pagerank(graph, mode)), as_dict(pagerank(shuffled, mode))
        assert set(a) == set(b)
        assert all(b[v] == pytest.approx(a[v], rel=1e-12) for v in a)


def test_standard_equals_dense_when_ids_are_exactly_the_range(spark):
    rng = random.Random(13)
    n = 15
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(50)]
    graph = make_graph(spark, n, edges)
    standard, dense = as_dict(pagerank(graph, "standard")), as_dict(pagerank(graph, "dense"))
    assert set(standard) == set(dense) == set(range(n))
    assert all(dense[v] == pytest.approx(standard[v], rel=1e-12) for v in standard)


def test_converged_ranks_take_few_steps_where_rank_stays_for_long(spark):
    # One article cites only itself, and four cite each other.
    edges = [(0, 0)] + [(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3, 4) if a != b] + [(4, 0), (5, 1), (6, 5)]
    graph = make_graph(spark, 7, edges)
    rows = pagerank_until_converged(graph).collect()
    want = brute_force(7, range(7), edges, "standard", steps=400)
    assert {r["id"]: r["rank"] for r in rows} == pytest.approx(want, rel=1e-10)
    assert rows[0]["steps"] < 40  # plain steps: 165


def test_converging_ranks_free_the_files_of_earlier_steps(spark, monkeypatch):
    freed = []
    monkeypatch.setattr(pagerank_module, "free_unused_files", lambda _: freed.append(1))
    n, edges = GRAPHS["mixed"]
    pagerank_textbook(make_graph(spark, n, edges))
    assert len(freed) >= 2
