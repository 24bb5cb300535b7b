import numpy as np
import pytest

from linkrank.llm.training_order import feistel_slots, sequences_from, training_shards

# Bytes as they are, plus a few merges.
VOCABULARY = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"th": 257, b"the": 258}


@pytest.mark.parametrize("count", [1, 2, 3, 7, 64, 1000, 4097])
def test_slots_are_a_keyed_permutation(count):
    slots = feistel_slots(np.arange(count), count, key=5)
    assert sorted(slots.tolist()) == list(range(count))
    assert (slots == feistel_slots(np.arange(count), count, key=5)).all()
    if count > 60:
        assert (slots != feistel_slots(np.arange(count), count, key=6)).mean() > 0.8
        assert abs(np.corrcoef(slots, np.arange(count))[0, 1]) < 0.4


def decode(tokens):
    names = {i: t for t, i in VOCABULARY.items()}
    ids = np.frombuffer(tokens, dtype=np.uint16).tolist()
    return [names.get(i) for i in ids]


def test_every_text_is_in_the_shards(spark):
    texts = [f"the text {i} ab " + "é\n" * (i % 40) for i in range(300)] + ["x" * 5000, "", None, "same", "same"]
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)], "text string, slot int, part int").repartition(3).persist()
    shards = training_shards(docs, VOCABULARY, length=16, per_shard=10, key=3).persist()
    rows = shards.orderBy("shard").collect()
    assert [r.shard for r in rows] == list(range(len(rows)))
    assert all(r.first_slot == 10 * r.shard and r.stride == 32 and len(r.data) == 32 * r.sequences for r in rows)
    assert all(r.sequences == 10 for r in rows[:-1])
    count = sum(r.sequences for r in rows)
    sequences = {r.slot: r.tokens for r in sequences_from(shards).collect()}
    assert sorted(sequences) == list(range(count))
    # Undo the permutation: the texts come back whole, one after the other.
    order = feistel_slots(np.arange(count), count, key=3)
    stream = [token for slot in order for token in decode(sequences[int(slot)])]
    found = b"".join(b"\0" if t is None else t for t in stream).split(b"\0")
    assert sorted(x.decode() for x in found if x) == sorted(t for t in texts if t)
    assert {r.slot: r.tokens for r in sequences_from(shards, 25).collect()} == {s: t for s, t in sequences.items() if s >= 25}


def test_empty_table(spark):
    assert training_shards(spark.createDataFrame([], "text string"), VOCABULARY).collect() == []
