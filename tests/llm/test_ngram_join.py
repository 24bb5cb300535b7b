import random
import re

import numpy as np
import pyarrow as pa

from linkrank.llm import ngram_join
from linkrank.llm.ngram_join import linked_sets, near_duplicate_components
from linkrank.llm.shingles import shingle_sets


def plain_sets(texts, k):
    out = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        out.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set())
    return out


def plain_components(ids, sets, percent):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in zip(ids, sets):
        for j, b in zip(ids, sets):
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def invented_texts(seed=5):
    """Random words with copies, light and heavy edits, a shared passage and odd texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 5)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n ", "one", "ONE", "one two", "x " * 3000, "x " * 200, "a b c d", "A  B\tc\nd", "É b c d", "é b c d"]
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([5, 30, 120, 400]))]
        if rnd.random() < 0.5:
            base += passage
        for _ in range(rnd.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rnd.randint(0, len(copy) // 30 + 1)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_shingle_sets_have_the_sizes_and_overlaps_of_plain_ones():
    texts = invented_texts(8)
    for k in (1, 4, 5):
        want = plain_sets(texts, k)
        got = {row: set(own.tolist()) for row, own in shingle_sets(pa.array(texts, pa.string()), k)}
        assert [len(got[i]) for i in range(len(texts))] == [len(s) for s in want]
        for i in range(0, len(texts), 3):
            for j in range(len(texts)):
                assert len(got[i] & got[j]) == len(want[i] & want[j])


def test_search_connects_what_a_full_comparison_connects():
    rnd = random.Random(1)
    base = list(range(300))
    sets = [sorted(set(rnd.sample(base, 290)) | {1000 + i}) for i in range(40)]
    sets += [sorted(rnd.sample(range(2000), 50)) for _ in range(20)] + [[7], [7, 8], [8]]
    for percent in (50, 90, 95, 100):
        links = linked_sets([np.array(s, dtype=np.int64) for s in sets], percent)
        for a, b in links:
            assert 100 * len(set(sets[a]) & set(sets[b])) >= percent * len(set(sets[a]) | set(sets[b]))
        reached = list(range(len(sets)))
        for a, b in links:
            low, high = sorted((reached[a], reached[b]))
            reached = [low if x == high else x for x in reached]
        assert dict(enumerate(reached)) == plain_components(list(range(len(sets))), [set(s) for s in sets], percent)


def test_components_equal_brute_force(spark, monkeypatch):
    texts = invented_texts()
    ids = [3 * i + 1 for i in range(len(texts))]
    # Extra columns with the names of intermediate ones must not matter.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, n_shingles int, component string")
    sets = plain_sets(texts, 4)
    want = plain_components(ids, sets, 85)
    rows = near_duplicate_components(docs.repartition(3), words=4, percent=85).collect()
    assert len(rows) == len(ids)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in zip(ids, sets)}
    # The same with every large group split into parts.
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 500)
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", 0)
    again = near_duplicate_components(docs, words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in again} == want


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text), (None, ""), (5, text), (5, text), (3, text + " x"), (9, "a b c d e f"), (9, "g h i j k l"), (10, "g h i j k l")]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=5, percent=80).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 56, 0), (0, 56, 0), (3, 57, 3), (5, 56, 3), (5, 56, 3), (9, 2, 9), (9, 2, 9), (10, 2, 9),
    ]
