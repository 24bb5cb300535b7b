"""Packing documents into training sequences of a fixed length.

Best fit with conflicts: documents are placed from long to short, each into
the fullest sequence that has room and does not clash with it. Open sequences
are kept in order of their free room, each with a bitmap of the duplicate
clusters and one of the sources that it can take no more of. The search goes
from the tightest fit to looser ones until a sequence is compatible.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.mixing import WORD
from linkrank.llm.ngram_join import near_duplicate_components
from linkrank.sources.tables import read_table

BATCH_DOCS = 20_000


class OpenSequences:
    """Sequences with free room, by room. `rooms` has bit r set when some
    sequence has r words of room, so the next fit is found by bit operations."""

    def __init__(self, capacity: int, max_per_source: int):
        self.capacity, self.max_per_source = capacity, max_per_source
        self.rooms = 0
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.clusters: list[int] = []
        self.full_sources: list[int] = []
        self.held: list[dict[int, int]] = []
        self.documents: list[int] = []

    def place(self, size: int, source: int, cluster_bit: int) -> tuple[int, int]:
        """Put a document into the tightest compatible sequence, or a new one:
        the sequence's number and the document's position in it."""
        source_bit = 1 << source
        above = self.rooms >> size
        room = size
        while above:
            skip = (above & -above).bit_length() - 1
            room, above = room + skip, above >> skip
            fits = self.by_room[room]
            for at in range(len(fits) - 1, -1, -1):
                chosen = fits[at]
                if not (self.clusters[chosen] & cluster_bit or self.full_sources[chosen] & source_bit):
                    fits[at] = fits[-1]
                    fits.pop()
                    if not fits:
                        self.rooms ^= 1 << room
                    return self._add(chosen, room - size, source, cluster_bit)
            room, above = room + 1, above >> 1
        self.clusters.append(0)
        self.full_sources.append(0)
        self.held.append({})
        self.documents.append(0)
        return self._add(len(self.clusters) - 1, self.capacity - size, source, cluster_bit)

    def _add(self, chosen: int, room: int, source: int, cluster_bit: int) -> tuple[int, int]:
        self.clusters[chosen] |= cluster_bit
        held = self.held[chosen][source] = self.held[chosen].get(source, 0) + 1
        if held >= self.max_per_source:
            self.full_sources[chosen] |= 1 << source
        if room:
            self.by_room[room].append(chosen)
            self.rooms |= 1 << room
        self.documents[chosen] += 1
        return chosen, self.documents[chosen]


def _pack(capacity: int, max_per_source: int):
    """Pack one batch: a row per piece of each document."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        whole, rest = rows["size"] // capacity, rows["size"] % capacity
        short = rows.assign(rest=rest, start=whole * capacity)[(rest > 0) | (rows["size"] == 0)]
        short = short.sort_values(["rest", "doc_id", "cluster"], ascending=[False, True, True], kind="stable")
        # Small numbers for the bitmaps. A cluster of one document needs no bit.
        sources = pd.factorize(short["source"], use_na_sentinel=False)[0].tolist()
        repeated = short["cluster"].duplicated(keep=False).to_numpy()
        clusters = np.full(len(short), -1)
        clusters[repeated] = pd.factorize(short["cluster"][repeated])[0]
        sequences = OpenSequences(capacity, max_per_source)
        placed = [
            sequences.place(size, source, 1 << cluster if cluster >= 0 else 0) if size else (None, None)
            for size, source, cluster in zip(short["rest"].tolist(), sources, clusters.tolist(), strict=True)
        ]
        packed = short.assign(sequence=[p[0] for p in placed], position=[p[1] for p in placed], words=short["rest"])
        # Pieces of full length are sequences of their own.
        full = rows.loc[rows.index.repeat(whole)]
        full = full.assign(start=full.groupby(level=0).cumcount() * capacity, position=1, words=capacity)
        full["sequence"] = np.arange(len(full)) + len(sequences.documents)
        pieces = pd.concat([packed, full])
        pieces["sequence"] = pieces["sequence"].astype("Int64") + pieces["batch"].astype("int64") * (1 << 32)
        pieces["position"] = pieces["position"].astype("Int32")
        return pieces[["doc_id", "sequence", "position", "start", "words"]]

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, max_per_source: int = 8, clusters: DataFrame | None = None) -> DataFrame:
    """(`doc_id`, `sequence`, `position`, `start`, `words`): which words of each
    document go to which place of which training sequence of `capacity` words.

    `docs` needs `doc_id`, `text` and `source`. A sequence holds at most one
    document of a duplicate cluster and `max_per_source` of a source; a null source
    is a source. `clusters` (`doc_id`, `cluster`) names the clusters; documents that
    it leaves out, or all without it, are clustered by equal text. Longer texts are
    cut into pieces of full length and a rest, so every word has one place. A
    text without words has one row with null `sequence` and `position`.
    Repeated rows are packed like copies.

    Batches of documents drawn by hash are packed independently, so a large
    source or group of copies is spread over all of them."""
    batches = max(1, math.ceil(docs.count() / BATCH_DOCS))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(batches)).cast("int").alias("batch"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("source").alias("source"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("cluster"),
    )
    if clusters is not None:
        named = clusters.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("cluster").cast("bigint").alias("named"))
        rows = rows.join(named, "doc_id", "left").withColumn("cluster", F.coalesce("named", "cluster")).drop("named")
    return rows.groupBy("batch").applyInPandas(
        _pack(capacity, max_per_source), "doc_id long, sequence long, position int, start long, words long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all `documents` into sequences of 2,048 words. Near copies (five-word
    shingles, similarity of 0.8 or more) never share a sequence. Documents without a
    `doc_id` are only kept apart from equal ones that have none either."""
    docs = read_table(spark, data_dir, "documents")
    near = near_duplicate_components(docs, words=5, percent=80)
    return pack_documents(docs, clusters=near.select("doc_id", F.col("component_id").alias("cluster")))
