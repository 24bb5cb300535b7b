import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import kmeans_tree
from linkrank.llm.kmeans_tree import best_leaves, file_under_leaves, fit_tree, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, vector string"


def plain(ids, x, queries, k):
    out = {}
    for i, q in zip(ids, x):
        if i in queries:
            d = [(float(np.sqrt(((v - q) ** 2).sum())), j) for j, v in zip(ids, x) if j != i]
            out[i] = sorted(d)[:k]
    return out


def test_all_leaves_are_reached_nearest_first():
    x = np.random.default_rng(1).normal(size=(900, 5))
    root, leaves = fit_tree(x)
    assert leaves > 10
    assert sorted(best_leaves(root, x[0], leaves)) == list(range(leaves))
    own = file_under_leaves(root, x)
    assert sum(own[i] in best_leaves(root, x[i], 2) for i in range(900)) > 800


def test_finds_the_true_neighbours(spark, monkeypatch):
    rnd = np.random.default_rng(5)
    x = np.concatenate([rnd.normal(size=(1500, 8)), np.repeat(rnd.normal(size=(1, 8)), 60, axis=0)])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(9000, None, ""), (9100, [0.0] * 8, ""), (9200, [1.0, None] + [0.0] * 6, ""), (9300, [float("nan")] * 8, ""), (9400, [float("inf")] * 8, ""), (9500, [1.0], ""), (9600, [], "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    want = plain(range(len(x)), x, set(range(0, len(x), 20)), 10)
    monkeypatch.setattr(kmeans_tree, "QUERIES", 30)
    monkeypatch.setattr(kmeans_tree, "STEP_ROWS", 40)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert set(found) == set(want)
    hits = sum(len(set(found[q]) & set(want[q])) for q in want)
    assert hits >= 0.93 * 10 * len(want)
    exact = {(q, i): d for q, own in plain(range(len(x)), x, set(want), len(x)).items() for d, i in own}
    assert all(exact[q, i] == d for q, own in found.items() for d, i in own)


def test_lonely_vectors_have_all_neighbours(spark):
    # Nearly all vectors lie in groups of copies, which need one leaf.
    rnd = np.random.default_rng(4)
    x = np.concatenate([np.repeat(rnd.normal(size=(20, 8)), 150, axis=0), 40 * rnd.normal(size=(40, 8))])
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") >= 2990).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(2990, 3040), 10)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    rows = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(table.limit(1), F.lit(True)).collect() == []
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []
