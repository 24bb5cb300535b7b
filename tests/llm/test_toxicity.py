"""All texts here are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm import toxicity
from linkrank.llm.training import fold, labelled_sample


def weight(text):
    model = toxicity.ToxicityModel(toxicity.built_in_entries())
    return float(toxicity.clause_features(pa.array([text]), model, toxicity.clause_grammar())[0, 0])


def test_clauses_are_weighed_by_what_surrounds_the_insult():
    plain = weight("What an idiot came along")
    assert weight("You are an IDIOT!") > plain > 0
    assert weight("She said idiot") < weight("She is an idiot")
    assert weight("It is not an idiot") < plain
    assert weight("They never said so. An idiot came") == pytest.approx(plain)
    assert weight("I will kill you") == weight("I will kill time") < weight("You, he will kill them") + 1
    assert weight("idiotic idea, a stupidly named scummy thing") == 0
    assert weight("") == weight("123 ... !!") == weight("a quiet day") == 0


def test_composition_equals_running_one_machine_after_the_other():
    a = toxicity.Transducer({(0, "x"): (1, None, 2.0), (1, "y"): (0, "z", 3.0)})
    b = toxicity.Transducer({(0, "z"): (1, "w", 5.0), (1, "y"): (0, None, 7.0)})
    both, rnd = a.then(b, "xyz"), random.Random(2)
    for _ in range(50):
        s = t = u = 0
        for symbol in rnd.choices("xyz", k=8):
            s, out, first = a.step(s, symbol)
            t, want, second = b.step(t, out) if out else (t, None, 1.0)
            u, got, product = both.step(u, symbol)
            assert (got, product) == (want, first * second)


def test_learns_unknown_words_and_handles_odd_texts(spark):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice(["ba", "lo", "mi", "te", "ru"]) for _ in range(3))
    rows = []
    for i in range(600):
        words = [word() for _ in range(60)]
        if i % 5 == 0:
            for _ in range(4):
                words[rnd.randrange(60)] = "zqua" + word()
        rows.append((i, " ".join(words), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "é" * 200_000, "x"), (1003, " . ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(1000, 1), (7000, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "toxic", 10_000))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scored) == len(rows)
    held_out = [r.doc_id for r in docs.where((fold("doc_id", 3) == 1) & (F.col("doc_id") < 600)).collect()]
    assert sum(scored[i].predicted == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert all(scored[i].predicted == 0 and 0 <= scored[i].score <= 1 for i in (1000, 1001, 1002, 1003))


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "you idiot, you stupid loser"), (2, "a fine day")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_toxicity(labelled_sample(docs, labels, "toxic", 100))
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()} == {1: 1, 2: 0}
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.01"
    scored = toxicity.toxicity_of_documents(spark, data).where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    rows = scored.select("toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.93 * len(rows)
