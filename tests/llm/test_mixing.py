import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights, share, limit):
    """Targets by source, worked out one full source at a time."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    open_, targets, left = set(names), {}, share * sum(sizes.values())
    while open_:
        rate = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * rate >= limit * sizes[s]}
        if not over:
            return targets | {s: weight[s] * rate for s in open_}
        for s in over:
            targets[s] = limit * sizes[s]
            left -= targets[s]
        open_ -= over
    return targets


def check(rows, by_source, weights=(3, 1, 2), share=1.5, limit=2, near=0.05):
    sizes = {s: sum(r.size for r in own) for s, own in by_source.items()}
    want = plain_targets(sizes, weights, share, limit)
    for s, own in by_source.items():
        assert all(r.source_size == sizes[s] for r in own)
        assert all(r.target == pytest.approx(want[s]) for r in own)
        assert all(0 <= r.taken <= limit * r.size and r.taken == r.copies * r.size for r in own)
        smallest = min((r.size for r in own if r.size), default=0)
        assert abs(sum(r.taken for r in own) - want[s]) <= max(near * want[s], smallest)


def test_targets_sizes_and_repeats(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(1500):
        source = "hot" if i % 2 else rnd.choice([None, "", "n", "a", "é", "z", "\U0001F600"])
        rows.append((i, rnd.choice([" ", "\n"]).join("w" for _ in range(int(rnd.paretovariate(1.2) * 5))), source, 1.0))
    rows += [(2000, None, "a", 1.0), (2001, " \t", "a", 1.0), (2002, "a b c", "only", 1.0), (2003, None, "void", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    mixed = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(mixed) == len(rows)
    by_source = {}
    for i, text, source, _ in rows:
        assert mixed[i].size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        by_source.setdefault(source, []).append(mixed[i])
    check(mixed, by_source)
    again = {r.doc_id: r for r in mix_sources(docs.repartition(5)).collect()}
    assert again == mixed


def test_important_documents_are_likelier(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    mixed = mix_sources(docs, share=0.3, importance=1 + 3 * (F.col("doc_id") % 2))
    taken = {r["odd"]: r["n"] for r in mixed.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("copies").alias("n")).collect()}
    assert taken[0] + taken[1] == 1200
    assert 3.2 < taken[1] / taken[0] < 5.5


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_documents_table(spark, data_root):
    data = f"{data_root}/sf0.01"
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "source").collect()}
    by_source = {}
    rows = mixed_documents(spark, data).collect()
    for r in rows:
        by_source.setdefault(sources[r.doc_id], []).append(r)
    assert len(rows) == len(sources)
    check(rows, by_source)
