"""All chat turns here are made up for the tests."""

import hashlib
import random

from linkrank.llm.chat import chat_examples, conversation_digests


def plain(turns):
    """Digests worked out from the turns themselves."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    text = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)
    loss = "".join(t or "" for _, r, t in turns if r == "assistant")
    return len(turns), hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def odd_conversations():
    rnd = random.Random(2)
    bits = ["</s>", "[INST]", "[/INST]", "\\", "\\\\", "<", "/s>", "[", "INST]", "$1", "\n", "ok", "é", "\U0001F600", " ", "<\\/s>", "[\\INST]", "|"]
    piece = lambda: "".join(rnd.choices(bits, k=rnd.randint(0, 12)))
    out = {-1: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]")]}
    for c in range(150):
        out[c] = [(i, rnd.choice(["user", "assistant", "assistant", "system", "to[INST]ol", None]), rnd.choice([piece(), piece(), None])) for i in range(rnd.randint(1, 7))]
    out[500] = [(1, "user", "a"), (1, "user", "a"), (1, "assistant", "b"), (None, "system", "c")]
    out[501] = [(i, "assistant" if i % 2 else "user", "long " * 2000) for i in range(40)]
    out[502] = [(0, "user", "nobody answers")]
    return out


def test_examples_read_back_exactly(spark):
    conversations = odd_conversations()
    rows = [(c, *t, "x", 1) for c, turns in conversations.items() for t in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string, loss int")
    examples = chat_examples(turns)
    found = {r.conv_id: r for r in conversation_digests(examples).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in found.items()} == {c: plain(t) for c, t in conversations.items()}
    by_conversation = {}
    for e in examples.collect():
        by_conversation.setdefault(e.conv_id, []).append(e)
    for c, own in by_conversation.items():
        replies = sum(role == "assistant" for _, role, _ in conversations[c])
        assert sum(e.loss_start is not None for e in own) == replies
        assert found[c].formatted_chars == sum(len(e.text) for e in own)
        # Control strings stand only where the template puts them.
        assert all(e.text.count("</s>") == e.text.count("[INST]") == e.text.count("[/INST]") == e.target_turn for e in own)


def test_only_the_reply_is_trained(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (1, 2, "user", "bye"), (1, 3, "assistant", "bye")], "conv_id long, turn int, role string, text string")
    first, second = chat_examples(turns).orderBy("target_turn").collect()
    assert first.text == "[INST]user[/INST]hi</s>[INST]assistant[/INST]yes?</s>"
    assert second.text[: len(first.text)] == first.text
    assert [e.text[e.loss_start : e.loss_start + e.loss_length] for e in (first, second)] == ["yes?", "bye"]


def test_no_python_in_the_plan_and_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    digests = conversation_digests(chat_examples(empty))
    assert digests.collect() == []
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
