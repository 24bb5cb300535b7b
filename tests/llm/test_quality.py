"""All texts here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from linkrank.llm import quality
from linkrank.llm.training import labelled_sample


def measures(text):
    return dict(zip(quality.MEASURES, quality.text_measures(pa.array([text], pa.string()))[0]))


def test_measures():
    m = measures("A b  a\tB a!")
    assert m["capitals"] == 2 / 11 and m["symbols"] == 1 / 11
    assert np.isclose(m["distinct"], 3 / 5**0.8) and m["repeated"] == 0
    assert np.isclose(m["pairs"], 3 / 4)
    assert measures("b a A a c")["repeated"] == 2 / 5
    for text in (None, "", " \n "):
        assert measures(text) == {x: float(x == "short") for x in quality.MEASURES}
    # Neighbouring texts don't touch: the last word of one and the first of the next are no repetition.
    both = quality.text_measures(pa.array(["x y", "y z", None, "x y"]))
    assert both[1, quality.MEASURES.index("repeated")] == 0 and (both[0] == both[3]).all()


def test_separates_prose_from_junk(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 8)))

    def text(i):
        words = [word() for _ in range(rnd.randint(20, 300))]
        if i % 3:
            return " ".join(words)
        return rnd.choice([" ".join(w for w in words for _ in range(9)), "!! ".join(words).upper(), " | ".join(words)])

    docs = spark.createDataFrame([(i, text(i), "x") for i in range(600)] + [(900, None, ""), (901, "", ""), (902, "a " * 400_000, "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.train_quality(labelled_sample(docs, labels, "quality", 1000), pairs=5000)
    scored = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored.values())
    assert sum(scored[i].predicted == (i % 3 > 0) for i in range(300, 600)) >= 294
    assert scored[902].predicted == 0


def test_one_label_only_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    model = quality.train_quality(labelled_sample(docs, labels, "quality", 10))
    assert {r.predicted for r in quality.score_quality(docs, model).collect()} <= {0, 1}
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.01"
    scored = quality.quality_of_documents(spark, data).where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    rows = scored.select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows)


def test_every_labelled_document_counts(spark):
    # One document in a thousand is poor, so that a small sample could miss them all.
    rows = [(i, "SALE!! " * 30 if i % 1000 == 7 else f"plain words number {i} in a row", int(i % 1000 != 7)) for i in range(30_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = quality.score_quality(table, model)
    assert {r.doc_id for r in scored.where("predicted = 0").collect()} == {i for i in range(30_000) if i % 1000 == 7}
