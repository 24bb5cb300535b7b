"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when the similarity of their shingle sets reaches a
threshold; the result names each document's connected component. The search
is exact:

1. Documents with equal shingle sets count once.
2. A document can only have a link if it shares enough of its shingles with
   any others at all. Blocks of documents exchange short shingle hashes to
   count that; most documents of a corpus leave here.
3. The rest is grouped by their rarest shingles: two linked documents always
   have one of these in common.
4. Within each group a T-occurrence search finds the links. The short inverted
   lists of a document's shingles are merged, and candidates that occur often
   enough are looked up in the long lists by binary search (DivideSkip).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.shingles import mix, shingle_sets, use_small_batches
from linkrank.operators.components import connected_components
from linkrank.operators.skew import join_group_values
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

BLOCK_SHINGLES = 1_500_000
BLOCK_DOCS = 65_000
GROUP_SHINGLES = 1_500_000
BROADCAST_ROWS = 1_000_000
NO_OWNER = 65_535


def _summaries(words: int):
    """Per document: the size of its shingle set and a 128-bit hash of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            keys = np.zeros((2, batch.num_rows), dtype=np.uint64)
            for row, own in shingle_sets(batch.column(1), words):
                n[row] = len(own)
                keys[0, row] = np.sum(mix(own), dtype=np.uint64)
                keys[1, row] = np.sum(mix(own ^ np.uint64(0xA5A5A5A5A5A5A5A5)), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64))],
                names=["doc_id", "n_shingles", "key_a", "key_b"],
            )

    return run


_MESSAGE = "bucket int, block long, docs binary, known binary, shingles binary, owners binary"
_REPLY = "block long, docs binary, known binary, owners binary, counts binary"


def _messages(block: int, docs: list[int], sets: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """What one block of documents tells about its shingles: for each bucket
    of the hash range, 32 more bits of every distinct shingle and its owner's
    place in the block. A shingle with several owners here names none: these
    owners are counted at once, and the count goes along with the block's
    document ids."""
    hashes = np.concatenate(sets) >> np.uint64(32 - bits)
    places = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) for s in sets])
    order = np.sort((hashes << np.uint64(16)) | places)
    shingle, owner = order >> np.uint64(16), (order & np.uint64(0xFFFF)).astype(np.uint16)
    first = np.append(True, shingle[1:] != shingle[:-1])
    alone = first & np.append(first[1:], True)
    known = np.bincount(owner[~alone], minlength=len(docs)).astype(np.int32)
    shingle, owner = shingle[first], np.where(alone, owner, NO_OWNER).astype(np.uint16)[first]
    bounds = np.searchsorted(shingle, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
    rows = [(block % (1 << bits), block, np.array(docs, dtype=np.int64).tobytes(), known.tobytes(), b"", b"")]
    rows += [
        (bucket, block, b"", b"", shingle[begin:end].astype(np.uint32).tobytes(), owner[begin:end].tobytes())
        for bucket, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
        if end > begin
    ]
    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
        names=["bucket", "block", "docs", "known", "shingles", "owners"],
    )


def _exchange(words: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same number for the same documents if the task runs again.
        block = TaskContext.get().partitionId() << 32
        docs: list[int] = []
        sets: list[np.ndarray] = []
        held = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, own in shingle_sets(batch.column(1), words):
                if len(own):
                    docs.append(ids[row])
                    sets.append(own)
                    held += len(own)
                if held >= BLOCK_SHINGLES or len(docs) >= BLOCK_DOCS:
                    yield _messages(block, docs, sets, bits)
                    docs, sets, held, block = [], [], 0, block + 1
        if docs:
            yield _messages(block, docs, sets, bits)

    return run


def _count_shared(messages: pa.Table) -> pa.Table:
    """For one bucket: a reply to each block with the places of the documents
    whose shingles have owners elsewhere, and how many. Every block sends a
    shingle at most once, so a very common one takes no more room than there
    are blocks."""
    shingles = [np.frombuffer(x, dtype=np.uint32) for x in messages["shingles"].to_pylist()]
    owner = np.concatenate([np.frombuffer(x, dtype=np.uint16) for x in messages["owners"].to_pylist()])
    starts = np.cumsum([0, *map(len, shingles)])
    shingle = np.concatenate(shingles)
    order = np.argsort(shingle, kind="stable")
    same = shingle[order][1:] == shingle[order][:-1]
    shared = np.zeros(len(shingle), dtype=bool)
    shared[order] = np.append(same, False)[: len(order)] | np.append(False, same)[: len(order)]
    shared &= owner != NO_OWNER
    owners, counts = [], []
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        places, n = np.unique(owner[begin:end][shared[begin:end]], return_counts=True)
        owners.append(places.tobytes())
        counts.append(n.astype(np.int32).tobytes())
    return messages.select(["block", "docs", "known"]).append_column("owners", pa.array(owners, pa.binary())).append_column("counts", pa.array(counts, pa.binary()))


def _sum_block(replies: pa.Table) -> pa.Table:
    """Add up the replies to one block."""
    docs = np.frombuffer(b"".join(replies["docs"].to_pylist()), dtype=np.int64)
    total = np.frombuffer(b"".join(replies["known"].to_pylist()), dtype=np.int32).astype(np.int64)
    owners = np.frombuffer(b"".join(replies["owners"].to_pylist()), dtype=np.uint16)
    counts = np.frombuffer(b"".join(replies["counts"].to_pylist()), dtype=np.int32)
    total = total + np.bincount(owners, weights=counts, minlength=len(docs)).astype(np.int64)
    return pa.table({"doc_id": docs, "shared": total})


def _needed(n: str, percent: int):
    """The least overlap that a set of `n` shingles needs with a linked one."""
    return F.ceil(F.col(n) * F.lit(percent) / F.lit(100))


def shared_shingle_counts(docs: DataFrame, words: int, total_shingles: int) -> DataFrame:
    """(`doc_id`, `shared`): how many of a document's shingles occur in other
    documents too. Hash collisions can only raise a count."""
    bits = min(16, max(4, math.ceil(math.log2(max(1, total_shingles) / 1_000_000))))
    return (
        docs.mapInArrow(_exchange(words, bits), _MESSAGE)
        .groupBy("bucket")
        .applyInArrow(_count_shared, _REPLY)
        .groupBy("block")
        .applyInArrow(_sum_block, "doc_id long, shared long")
    )


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.view(np.int64) for _, own in shingle_sets(batch.column(1), words)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets) if sets else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=["doc_id", "shingles"]
            )

    return run


class _Sets:
    """Disjoint sets of 0..n-1 with the least member as root."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, x: np.ndarray) -> np.ndarray:
        up = self.parent[x]
        while True:
            above = self.parent[up]
            if np.array_equal(above, up):
                self.parent[x] = up
                return up
            up = above

    def join(self, a: int, b: int) -> None:
        self.parent[max(a, b)] = min(a, b)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets as all links of the threshold would.

    Each set searches those before it in the list. Of its inverted
    lists the longest are set aside; the others are merged, and a candidate
    must occur in at least the needed overlap less the number of lists set
    aside. Its remaining occurrences are found by binary search. Candidates
    that are already connected with the set are skipped."""
    n = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), n)
    distinct, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    postings = rows[order]
    keys = token[order] * len(sets) + postings
    lengths = np.bincount(token, minlength=len(distinct))
    begins = np.cumsum(lengths) - lengths
    first = np.cumsum(n) - n
    joined, links = _Sets(len(sets)), []
    spare = 0.0085 * math.log2(max(2, int(lengths.max()))) + 1
    for q in range(1, len(sets)):
        least = -(-percent * int(n[q]) // 100)
        own = token[first[q] : first[q] + n[q]]
        own = own[np.argsort(lengths[own], kind="stable")]
        set_aside = min(least - 1, int(least / spare))
        short, long = own[: len(own) - set_aside], own[len(own) - set_aside :]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        merged = np.concatenate([postings[begins[t] : begins[t] + lengths[t]] for t in short])
        merged = np.sort(merged[merged < q])
        if not len(merged):
            continue
        at = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        candidates, counts = merged[at], np.diff(np.append(at, len(merged)))
        fits = (counts >= least - set_aside) & (100 * n[candidates] >= percent * n[q]) & (100 * n[q] >= percent * n[candidates])
        candidates, counts = candidates[fits], counts[fits]
        while len(candidates):
            other = joined.roots(candidates) != joined.roots(np.array([q]))[0]
            candidates, counts = candidates[other], counts[other]
            some, found = candidates[:64], counts[:64]
            if len(some) and len(long):
                probes = (long[:, None] * len(sets) + some[None, :]).ravel()
                place = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
                found = found + (keys[place] == probes).reshape(len(long), len(some)).sum(axis=0)
            for c in some[100 * found >= percent * (n[q] + n[some] - found)]:
                a, b = joined.roots(np.array([q, c]))
                if a != b:
                    joined.join(int(a), int(b))
                    links.append((q, int(c)))
            candidates, counts = candidates[64:], counts[64:]
    return links


def _search_group(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        values = group["shingles"].combine_chunks()
        offsets = values.offsets.to_numpy()
        flat = values.values.to_numpy()
        sets = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ids = group["doc_id"].to_numpy()
        links = linked_sets(sets, percent)
        return pa.table({"src": pa.array([ids[a] for a, _ in links], pa.int64()), "dst": pa.array([ids[b] for _, b in links], pa.int64())})

    return run


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(`doc_id`, `n_shingles`, `component_id`) for every row of `docs`.

    `docs` needs `doc_id` and `text`; other columns are ignored. Rows with the
    same id are one document with several texts: whatever is linked to one of
    them is linked to all. A row with a null id is compared with nothing and has
    a null `component_id`. Two documents are linked when 100 * common shingles >= `percent`
    * all shingles of both; `component_id` is the least `doc_id` reachable by
    links. A text with fewer than `words` words has its word sequence as its
    only shingle. A null, empty or blank text has no shingles and no links.
    No group of copies is capped: equal sets count once, and large groups of
    similar ones are searched in pairs of bounded blocks.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts = rows.where("doc_id IS NOT NULL")
    folder = work_path(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    summary = "doc_id long, n_shingles long, key_a long, key_b long"
    sizes = stored(texts.mapInArrow(_summaries(words), summary), "sizes")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    set_key = ["n_shingles", "key_a", "key_b"]
    firsts = stored(
        sizes.where("n_shingles > 0").groupBy(*set_key).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "firsts"
    )

    shared = shared_shingle_counts(texts, words, total)
    candidates = stored(
        firsts.select(F.col("first_id").alias("doc_id"), "n_shingles")
        .join(shared, "doc_id")
        .where(F.col("shared") >= _needed("n_shingles", percent))
        .select("doc_id"),
        "candidates",
    )
    few = candidates.count() <= BROADCAST_ROWS
    sets = stored(
        texts.join(F.broadcast(candidates) if few else candidates, "doc_id", "left_semi").mapInArrow(
            _sets(words), "doc_id long, shingles array<long>"
        ),
        "sets",
    )
    links = _links_within(sets, percent, stored)
    components = connected_components(links)
    named = stored(
        firsts.join(components, F.col("first_id") == F.col("id"), "left").select(
            *set_key, F.coalesce("component", "first_id").alias("component_id"), "copies"
        ),
        "named",
    )
    with_sets = join_group_values(sizes.where("n_shingles > 0"), named, set_key, "copies").select("doc_id", "n_shingles", "component_id")
    nameless = rows.where("doc_id IS NULL").mapInArrow(_summaries(words), summary)
    alone = sizes.where("n_shingles = 0").unionByName(nameless)
    return with_sets.unionByName(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _links_within(sets: DataFrame, percent: int, stored) -> DataFrame:
    """(`src`, `dst`) links that connect distinct sets as all links would."""
    flat = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    lists = stored(
        flat.groupBy("shingle").agg(F.count("*").alias("length"), F.min("doc_id").alias("head")).where("length > 1"), "lists"
    )
    # A linked document shares a shingle among the n - needed + 1 rarest of its
    # set. Those that nobody shares come first in that order and drop out here.
    by_doc = Window.partitionBy("doc_id")
    rarest = (
        join_group_values(flat, lists, ["shingle"], "length")
        .withColumn("place", F.row_number().over(by_doc.orderBy("length", "shingle")))
        .withColumn("held", F.count("*").over(by_doc))
        .where(F.col("place") <= F.col("held") - _needed("n", percent) + 1)
    )
    near = stored(rarest.select("doc_id", "head").distinct(), "near")
    # A document may be the head of a list without being near anything itself.
    groups = connected_components(near, "doc_id", "head").withColumnRenamed("id", "doc_id")
    members = stored(groups.join(sets, "doc_id").select("doc_id", "component", "shingles"), "members")
    parts = members.groupBy("component").agg(
        F.count("*").alias("docs"), F.ceil(F.sum(F.size("shingles")) / F.lit(GROUP_SHINGLES)).cast("int").alias("parts")
    )
    # A group beyond the size of a block is split into parts, and every pair of
    # parts meets in one task.
    placed = join_group_values(members, parts.where("docs > 1"), ["component"], "docs").withColumn(
        "side", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    )
    pairs = (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where((F.col("parts") == 1) | (F.col("side") != F.col("other")))
        .select("component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "doc_id", "shingles")
    )
    return stored(pairs.groupBy("component", "low", "high").applyInArrow(_search_group(percent), "src long, dst long"), "links")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the `documents` table: four-word shingles
    and a similarity of at least 0.85."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), words=4, percent=85)
