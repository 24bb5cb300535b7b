import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import lexical_search
from linkrank.llm.lexical_search import build_index, coordinates, documents_for_benchmark, search_index, sketch, term_counts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, items, k=10):
    """All scores of all documents by plain counting."""
    counted = [(i, Counter(terms_of(text))) for i, text in docs if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in items:
        if text is not None:
            queries.setdefault(item, set()).update(terms_of(text))
    out = set()
    for item, terms in queries.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]
            )
            if score:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs, items, **options):
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3))
    rows = search_index(index, spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    assert len(set(rows)) == len(rows)
    return set(map(tuple, rows))


def test_terms():
    texts = ["It's 5 o'clock: Ärger_im ΣΧ x", None, "", "--- ", "a-A a"]
    rows = {row: (len(terms), counts.tolist()) for row, terms, counts in term_counts(pa.array(texts))}
    assert [rows[i][0] for i in range(5)] == [len(set(terms_of(t))) for t in texts]
    assert rows[4] == (1, [3])


def test_sketches_bound_counts():
    rnd = np.random.default_rng(1)
    for size in (0, 1, 7, 3000):
        terms = np.unique(rnd.integers(0, 1 << 63, size, dtype=np.uint64))
        counts = rnd.integers(1, 400, len(terms))
        folded = sketch(terms, counts)
        assert len(folded) >= 8 * len(terms)
        assert all((folded[places] >= np.minimum(counts, 255)).all() for places in coordinates(terms, len(folded)))


def test_equals_brute_force(spark, monkeypatch):
    # Invented words; some documents are long, repeated, empty or null.
    rnd = np.random.default_rng(2)
    words = [f"w{i}" for i in range(400)] + ["Straße", "ÉTÉ", "été"]
    text = lambda n: " ".join(words[int(x)] for x in np.minimum(rnd.zipf(1.3, n), len(words)) - 1)
    docs = [(i, text(int(rnd.integers(1, 60))), "") for i in range(400)]
    docs += [(500 + i, docs[i % 3][1], None) for i in range(30)]
    docs += [(600, None, ""), (601, "", ""), (602, "?! --", ""), (603, "w1 " * 5000 + text(20_000), ""), (None, "w1 w2", ""), (7, "w3", "")]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, ""), (32, "unknown"), (None, "w5 w6"), (33, "w1"), (33, "w2"), (33, "w1")]
    plain = [(i, t) for i, t, _ in docs]
    assert found(spark, docs, items) == brute_force(plain, items)
    monkeypatch.setattr(lexical_search, "BATCH_CHARS", 200)
    monkeypatch.setattr(lexical_search, "SLICE_CELLS", 3000)
    assert found(spark, docs, items, k=3) == brute_force(plain, items, 3)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == found(spark, [(1, "a", "")], []) == found(spark, [(1, " ", "")], [(1, "a")]) == set()


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_documents_for_benchmark(spark, data_root, tables):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{data_root}/{tables}/{name}.parquet").select("doc_id" if name == "documents" else "item_id", "text").collect()]
    rows = documents_for_benchmark(spark, f"{data_root}/{tables}").collect()
    assert set(map(tuple, rows)) == brute_force(read("documents"), read("benchmark"))
