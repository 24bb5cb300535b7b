"""Training examples from conversations, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trainable. The template writes a turn as

    [INST]role[/INST]text</s>

and keeps its control strings out of roles and texts by a backslash inside
them ([\\INST], [\\/INST], <\\/s>); backslashes themselves are doubled. Removing
the escapes gives back the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    """The text without any control string of the template."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"(\[)(?=/?INST\])|(<)(?=/s>)", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """(`conv_id`, `target_turn`, `text`, `loss_start`, `loss_length`).

    `turns` has `conv_id`, `turn`, `role` and `text`, one row per turn, in any
    order; ties of `turn` are ordered by role and text, repeated rows stay, and
    null roles and texts are empty. `target_turn` counts the turns of an
    example. Its trainable part are the `loss_length` characters (code points)
    from `loss_start` (0-based) of `text`, as escaped there. Turns after the
    last assistant turn, or of a conversation without one, come in a last
    example that has nothing to train: its `loss_length` is 0 and its
    `loss_start` null."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit("[INST]"), escape(t["role"]), F.lit("[/INST]"), escape(t["text"]), F.lit("</s>")))
    count = F.size("turns")
    is_target = lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))
    examples = conversations.select(
        "conv_id", "turns", written.alias("written"), F.explode(F.filter(F.sequence(F.lit(1), count), is_target)).alias("target_turn")
    )
    target = F.element_at("turns", F.col("target_turn"))
    trained = target["role"] == "assistant"
    length = F.when(trained, F.length(escape(target["text"]))).otherwise(0)
    return examples.select(
        "conv_id",
        "target_turn",
        F.array_join(F.slice("written", F.lit(1), F.col("target_turn")), "").alias("text"),
        length.cast("bigint").alias("loss_length"),
        trained.alias("trained"),
    ).select(
        "conv_id",
        "target_turn",
        "text",
        F.when(F.col("trained"), F.length("text") - F.length(F.lit("</s>")) - F.col("loss_length")).cast("bigint").alias("loss_start"),
        "loss_length",
    )


def read_turns(text: Column) -> Column:
    """The turns (`role`, `text`) of an example, read from its text."""
    parts = F.split(text, r"</s>")
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substring(part, F.lit(len("[INST]") + 1), F.length(part)), "[/INST]", 1)).alias("role"),
            unescape(F.substring_index(part, "[/INST]", -1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold of each conversation, read back from their text:
    (`conv_id`, `n_turns`, `turns_sha256`, `loss_chars`, `loss_sha256`,
    `formatted_chars`).

    `turns_sha256` covers role, line break, text, line break of every turn and
    `loss_sha256` all trainable text in order, both without escapes;
    `formatted_chars` is the length of all examples together."""
    trained = F.when(
        F.col("loss_length") > 0, F.substring("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_length").cast("int"))
    ).otherwise("")
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "target_turn").alias("longest"),
        F.array_join(F.sort_array(F.collect_list(F.struct("target_turn", unescape(trained).alias("text"))))["text"], "").alias("loss"),
        F.sum(F.length("text")).cast("bigint").alias("formatted_chars"),
    )
    turns = by_conversation.withColumn("turns", read_turns(F.col("longest")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
