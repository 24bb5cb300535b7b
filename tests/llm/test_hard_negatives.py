import math

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import hard_negatives
from linkrank.llm.hard_negatives import mine_hard_negatives, summaries

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score int"


def brute_force(rows, every, positives=5, negatives=3):
    own = {}
    for i, vector, label in sorted((i, tuple(v), y) for i, v, y in rows):
        own.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a, (label, x) in own.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in own.items() if i != a)
        for s, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fitting = [(i, -n) for n, i, other in scored if other != label and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            out |= {(a, positive, rank, i, -s, n) for rank, (i, n) in enumerate(fitting, 1)}
    return out


def mined(spark, rows, every):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], y, "x", 1) for i, v, y in rows], SCHEMA)
    found = mine_hard_negatives(table.repartition(3), F.col("vec_id") % every == 0).collect()
    assert len(set(found)) == len(found)
    return set(map(tuple, found))


def test_summaries_bound_inner_products():
    x = np.floor(300 * np.random.default_rng(1).normal(size=(50, 10)))
    exact = x @ x.T
    for segments in (1, 3, 10, 20):
        mean, deviation = summaries(x, segments)
        middle, spread = mean @ mean.T, deviation @ deviation.T
        assert (abs(exact - middle) <= spread + 1e-6).all()
    assert np.allclose(spread, 0)


def test_equals_brute_force(spark, monkeypatch):
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(6, 12))
    # A third of all rows has label 0; some vectors are equal, so scores tie.
    rows = [(i, (centres[i % 6] + 0.6 * rnd.normal(size=12)).astype(np.float32).tolist(), 0 if i % 3 == 0 else int(rnd.integers(1, 5))) for i in range(900)]
    rows += [(1000 + i, rows[i % 4][1], i % 3) for i in range(60)]
    rows += [(2000, [0.0] * 12, 1), (2010, (-centres[0]).tolist(), 77)]
    odd = [(3000, None, 1), (3010, rows[0][1], None), (3020, [float("nan")] * 12, 1), (3030, [float("inf")] + [0] * 11, 1), (3040, [None] + [0] * 11, 1), (3050, [1.0], 1), (3060, [], 1)]
    want = brute_force([(i, np.array(v, np.float32).astype(float), y) for i, v, y in rows], 10)
    assert len(want) > 500
    assert mined(spark, rows + odd + rows[:20], 10) == want
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "STEP_ANCHORS", 7)
    assert mined(spark, rows + odd, 10) == want


def test_few_rows(spark):
    assert mined(spark, [], 1) == mined(spark, [(0, [1, 2], 1)], 1) == mined(spark, [(0, [1, 2], 1), (1, [1, 2], 1)], 1) == set()
    rows = [(0, [1, 0], 1), (1, [1, 0], 1), (2, [0.75, 0], 2), (2, [0.75, 0], 3)]
    assert mined(spark, rows, 5) == {(0, 1, 1, 2, 65536, 49152)}
