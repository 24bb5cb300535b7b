import random
from collections import Counter

from linkrank.llm.packing import OpenSequences, pack_documents, packed_documents


def plain_best_fit(items, capacity, max_per_source):
    """The room left by always searching all sequences for the tightest fit."""
    bins = []
    for size, source, cluster in items:
        fits = [b for b in bins if b["room"] >= size and cluster not in b["clusters"] and b["sources"].count(source) < max_per_source]
        if fits:
            chosen = min(fits, key=lambda b: b["room"])
        else:
            bins.append(chosen := {"room": capacity, "clusters": set(), "sources": []})
        chosen["room"] -= size
        chosen["clusters"].add(cluster)
        chosen["sources"].append(source)
    return bins


def test_always_finds_the_tightest_compatible_sequence():
    rnd = random.Random(9)
    # One item per source and cluster: the choice among equal rooms can't matter.
    items = [(rnd.randint(1, 60), i, i) for i in range(400)]
    opened = OpenSequences(100, 1)
    for size, source, cluster in items:
        opened.place(size, source, 1 << cluster)
    rooms = sorted(room for room, held in enumerate(opened.by_room) for _ in held)
    assert rooms == sorted(b["room"] for b in plain_best_fit(items, 100, 1) if b["room"])


def test_conflicts_and_whole_texts(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(str(rnd.randrange(9)) for _ in range(rnd.choice([1, 5, 30, 70, 250]))), rnd.choice([None, "a", "hot", "hot", "hot"]), 7) for i in range(500)]
    rows += [(1000 + i, "the very same text", "b", 7) for i in range(200)]
    rows += [(2000, None, "a", 7), (2001, "", None, 7), (2002, "x " * 100, "a", 7), (2003, "x " * 200, "a", 7), (5, rows[5][1], "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    pieces = pack_documents(docs, capacity=100, max_per_source=3).collect()
    source, text = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.words))
        if p.sequence is not None:
            by_sequence.setdefault(p.sequence, []).append(p)
    for i, t in text.items():
        n, copies = len((t or "").split()), 2 if i == 5 else 1
        want = [(a, min(100, n - a)) for a in range(0, n, 100)] or [(0, 0)]
        assert sorted(by_doc[i]) == sorted(want * copies)
    for held in by_sequence.values():
        assert sum(p.words for p in held) <= 100
        assert sorted(p.position for p in held) == list(range(1, len(held) + 1))
        assert len({text[p.doc_id] for p in held}) == len(held)
        assert all([source[p.doc_id] for p in held].count(s) <= 3 for s in ("hot", "b"))
    assert {p.doc_id for p in pieces if p.sequence is None} == {2000, 2001}


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_near_copies_never_share_a_sequence(spark, scratch):
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{base} end{i}", "a") for i in range(8)] + [(100 + i, " ".join(f"w{i}x{j}" for j in range(61)), "b") for i in range(8)]
    rows += [(None, f"{base} end0", "a"), (None, f"{base} end0", "a"), (200, None, None), (201, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    pieces = packed_documents(spark, scratch).collect()
    assert Counter(p.doc_id for p in pieces) == Counter(r[0] for r in rows)
    near = [p.sequence for p in pieces if p.doc_id is not None and p.doc_id < 8]
    assert len(set(near)) == len(near) == 8
    assert len({p.sequence for p in pieces if p.sequence is not None}) == 8
