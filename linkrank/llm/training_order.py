"""Token sequences in a random global order, ready for sequential reading.

Texts become token ids, joined into sequences of a fixed length. A keyed
Feistel permutation gives each of the N sequences its slot in 0..N-1 without
sorting by a random key: the sequence's number is halved into two words that
scramble each other, and a result beyond N is scrambled again (cycle walking).
Ranges of slots are then written as shards. Every sequence takes the same
number of bytes, so a reader finds any slot by arithmetic and can resume there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.shingles import mix, use_small_batches
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

# How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def feistel_slots(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0..`count`-1 chosen by `key`, at `numbers`."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)) * np.uint64(0x9E3779B97F4A7C15))
    out = np.array(numbers, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_sequences(docs: DataFrame, vocabulary: dict[bytes, int], length: int) -> DataFrame:
    """(`part`, `number`, `tokens`): the token ids of all texts, each text
    followed by the id after the vocabulary's last, cut into sequences of
    `length` ids. The end of a task's last sequence is filled with that id."""
    end = len(vocabulary)
    kind = np.uint16 if end < 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        part, number, held = TaskContext.get().partitionId(), 0, np.empty(0, dtype=kind)

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            rows = [ids[i : i + length].tobytes() for i in range(0, len(ids), length)]
            numbers = np.arange(number, number + len(rows))
            number += len(rows)
            return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), pa.array(numbers), pa.array(rows, pa.binary())], names=["part", "number", "tokens"])

        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                texts = batch.column(0).slice(begin, 500).to_pylist()
                ids = [np.array([*encoding.encode_ordinary(text), end], dtype=kind) for text in texts if text]
                held = np.concatenate([held, *ids])
                whole = len(held) - len(held) % length
                if whole:
                    yield cut(held[:whole])
                    held = held[whole:]
        if len(held):
            yield cut(np.append(held, np.full(length - len(held), end, dtype=kind)))

    return docs.select("text").mapInArrow(run, "part int, number long, tokens binary")


def training_shards(docs: DataFrame, vocabulary: dict[bytes, int], length: int = 1024, per_shard: int = 1024, key: int = 1) -> DataFrame:
    """(`shard`, `first_slot`, `sequences`, `stride`, `data`): all texts of
    `docs` as token sequences in the order that `key` chooses.

    Slot s lies in shard s // `per_shard`, `stride` bytes after the slot before
    it. Ids are little-endian, of 2 bytes for vocabularies below 65,536 and
    else 4. Null and empty texts have no tokens. Only `text` is read; repeated
    rows are encoded each time. The sequences are stored once, so that their
    numbers stay the same when a task runs again."""
    spark = docs.sparkSession
    use_small_batches(spark)
    path = work_path(spark, "sequences")
    made = token_sequences(docs, vocabulary, length)
    made.write.parquet(path)
    made = spark.read.schema(made.schema).parquet(path)
    # One row per task of the encoding.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = made.groupBy("part").agg(F.count("*").alias("n")).select("part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    count = made.count()

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = feistel_slots(batch.column(0).to_numpy(), count, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), batch.column(1)], names=["slot", "tokens"])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows = None, []

        def written() -> pa.RecordBatch:
            values = [[shard], [shard * per_shard], [len(rows)], [len(rows[0])], [b"".join(rows)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()], strict=True)],
                names=["shard", "first_slot", "sequences", "stride", "data"],
            )

        for batch in batches:
            for slot, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if slot // per_shard != shard:
                    if rows:
                        yield written()
                    shard, rows = slot // per_shard, []
                rows.append(tokens)
        if rows:
            yield written()

    shards = max(1, -(-count // per_shard))
    ranges = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // 64))
    numbered = made.join(F.broadcast(parts), "part").select((F.col("offset") + F.col("number")).alias("index"), "tokens")
    shard = F.floor(F.col("slot") / per_shard)
    return (
        numbered.mapInArrow(permute, "slot long, tokens binary")
        .repartitionById(ranges, F.floor(shard * ranges / shards).cast("int"))
        .sortWithinPartitions("slot")
        .mapInArrow(join_up, "shard long, first_slot long, sequences int, stride int, data binary")
    )


def sequences_from(shards: DataFrame, slot: int = 0) -> DataFrame:
    """(`slot`, `tokens`) of all sequences from a slot on, to resume reading."""
    rows = shards.where(F.col("first_slot") + F.col("sequences") > slot).select(
        "*", F.posexplode(F.sequence(F.lit(0), F.col("sequences") - 1)).alias("place", "_")
    )
    tokens = F.substring("data", F.col("place") * F.col("stride") + 1, F.col("stride"))
    return rows.select((F.col("first_slot") + F.col("place")).alias("slot"), tokens.alias("tokens")).where(F.col("slot") >= slot)


def shards_of_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All `documents` as shards of 1,024 sequences of 1,024 tokens. The
    vocabulary lies in the folder `tokenizers`, by default the one that the
    environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"] if tokenizers is None else tokenizers
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return training_shards(read_table(spark, data_dir, "documents"), vocabulary)
