"""Ranked lexical search over whole texts by hashed max-sketches.

The index holds for every document its terms with their counts, and a sketch:
each term is hashed to two coordinates, which keep the greatest count of the
terms that meet there. Looking up a query's terms in the sketch, each at its
smaller coordinate, can therefore only overrate a document. A search takes a batch of queries, bounds all
documents by their sketches, and scores exactly in descending order of the
bounds, until no bound reaches the worst of the best scores so far. The result
is that of scoring every document.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.shingles import hashed_chunks, use_small_batches
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

BATCH_CHARS = 2_000_000
SLICE_CELLS = 4_000_000
ROOM = 8  # sketch coordinates per distinct term, at least
SATURATED = 255

INDEX = "doc_id long, length long, terms binary, counts binary, sketch binary"


def _term_bytes() -> np.ndarray:
    """Terms consist of 0-9, A-Z, a-z and all bytes of other letters and signs;
    every other byte reads as a space."""
    read_as = np.arange(256, dtype=np.uint8)
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        read_as[first : last + 1] = 32
    return read_as


TERM_BYTES = _term_bytes()


def term_counts(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every text its row, the sorted hashes of its distinct terms and how
    often each occurs."""
    for first, _, offsets, hashes, bounds in hashed_chunks(texts, TERM_BYTES):
        for row in range(len(offsets) - 1):
            terms, counts = np.unique(hashes[bounds[row] : bounds[row + 1]], return_counts=True)
            yield first + row, terms, counts


def coordinates(terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each term in a sketch of `size` (a power of two)."""
    last = np.uint64(size - 1)
    return (terms & last).astype(np.int64), (terms >> np.uint64(32) & last).astype(np.int64)


def sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The greatest count per coordinate. The size is a power of two that grows
    with the number of terms, so long texts are bounded as well as short ones.
    Counts from `SATURATED` on are all stored as that."""
    size = 1 << max(4, (ROOM * len(terms) - 1).bit_length())
    out = np.zeros(size, dtype=np.uint8)
    for places in coordinates(terms, size):
        np.maximum.at(out, places, np.minimum(counts, SATURATED).astype(np.uint8))
    return out


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(int(n.sum()), t.tobytes(), n.astype(np.int32).tobytes(), sketch(t, n).tobytes()) for _, t, n in term_counts(batch.column(1))]
        length, terms, counts, sketches = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(length, pa.int64()), *(pa.array(x, pa.binary()) for x in (terms, counts, sketches))],
            names=["doc_id", "length", "terms", "counts", "sketch"],
        )


def build_index(docs: DataFrame) -> DataFrame:
    """The search index of `docs` (`doc_id`, `text`), written to the shared
    folder: one row per document that has an id and at least one term."""
    spark = docs.sparkSession
    use_small_batches(spark)
    path = work_path(spark, "lexical-index")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    index = texts.mapInArrow(_index, INDEX).where("length > 0")
    index.write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


@dataclass
class Batch:
    """Queries searched together: the distinct terms of all, and for each query
    its id and the places of its terms among them."""

    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


def _batches(items: DataFrame) -> Iterator[Batch]:
    """All items, a bounded number of characters at a time."""
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // BATCH_CHARS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        own: dict[int | None, list[np.ndarray]] = {}
        ids = rows["item_id"].to_pylist()
        for row, terms, _ in term_counts(rows["text"]):
            own.setdefault(ids[row], []).append(terms)
        sets = {item: np.unique(np.concatenate(terms)) for item, terms in own.items()}
        sets = {item: terms for item, terms in sets.items() if len(terms)}
        if sets:
            distinct = np.unique(np.concatenate(list(sets.values())))
            yield Batch(list(sets), distinct, [np.searchsorted(distinct, terms) for terms in sets.values()])


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Ids, lengths, terms and counts of a batch of the index, and all sketches
    in one array with their offsets."""

    def arrays(column: pa.Array, kind) -> list[np.ndarray]:
        return [np.frombuffer(x.as_buffer(), dtype=kind) for x in column]

    offsets = np.frombuffer(batch.column(4).buffers()[1], dtype=np.int32)[batch.column(4).offset :][: batch.num_rows + 1].astype(np.int64)
    data = np.frombuffer(batch.column(4).buffers()[2], dtype=np.uint8)
    return batch.column(0).to_numpy(), batch.column(1).to_numpy(), arrays(batch.column(2), np.uint64), arrays(batch.column(3), np.int32), data, offsets


def _document_counts(terms: np.ndarray):
    """How many documents of a task hold each of `terms`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for own in batch.column(0):
                own = np.frombuffer(own.as_buffer(), dtype=np.uint64)
                place = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += own[place] == terms
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["place", "documents"])

    return run


def impact(count: np.ndarray, dampening: np.ndarray) -> np.ndarray:
    """What a term that occurs `count` times adds per unit of its weight, as an
    integer below 1,000,000: more for more occurrences, less in long texts."""
    return (1_000_000_000 * count) // (1000 * count + 8 * dampening)


def _search(batch: Batch, weights: np.ndarray, documents: int, total_length: int, k: int):
    """The task's `k` best documents of every query."""
    query_terms = [batch.terms[places] for places in batch.places]
    query_weights = [weights[places] for places in batch.places]
    flat = np.concatenate(batch.places)
    starts = np.cumsum([0, *map(len, batch.places[:-1])])

    def bounds(sketches: np.ndarray, dampening: np.ndarray) -> np.ndarray:
        """Upper bounds of all scores, a row per document, from equally long sketches."""
        found = np.minimum(*(sketches[:, places] for places in coordinates(batch.terms, sketches.shape[1])))
        doc, term = np.nonzero(found)
        count = found[doc, term].astype(np.int64)
        most = np.where(count == SATURATED, 1_000_000, impact(count, dampening[doc]))
        out = np.zeros(found.shape, dtype=np.int64)
        out[doc, term] = most * weights[term]
        return np.add.reduceat(out[:, flat], starts, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in batch.ids]  # (-score, doc_id), best first
        for rows in batches:
            ids, length, terms, counts, data, offsets = _columns(rows)
            dampening = 10 + (90 * length * documents) // total_length
            sizes = np.diff(offsets)
            for size in np.unique(sizes):
                alike = np.flatnonzero(sizes == size)
                step = max(1, SLICE_CELLS // max(len(flat), int(size)))
                for chosen in (alike[i : i + step] for i in range(0, len(alike), step)):
                    bound = bounds(data[offsets[chosen][:, None] + np.arange(size)], dampening[chosen])
                    for query, top in enumerate(best):
                        least = -top[-1][0] if len(top) == k else 1
                        promising = np.flatnonzero(bound[:, query] >= least)
                        for at in promising[np.argsort(-bound[promising, query], kind="stable")]:
                            if bound[at, query] < least:
                                break
                            doc = chosen[at]
                            place = np.minimum(np.searchsorted(terms[doc], query_terms[query]), len(terms[doc]) - 1)
                            held = np.flatnonzero(terms[doc][place] == query_terms[query])
                            score = int((query_weights[query][held] * impact(counts[doc][place[held]].astype(np.int64), dampening[doc])).sum())
                            if score >= least:
                                bisect.insort(top, (-score, int(ids[doc])))
                                del top[k:]
                                least = -top[-1][0] if len(top) == k else 1
        found = [(item, doc, -score) for item, top in enumerate(best) for score, doc in top]
        item, doc, score = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], names=["item", "doc_id", "score"])

    return run


def search_index(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(`item_id`, `rank`, `doc_id`, `score`): the `k` documents of `index` with
    the highest scores above 0 for each row of `items` (`item_id`, `text`), best
    first, ties to the smaller `doc_id`.

    A rare term weighs more than a common one, repeats count less and less, and
    long documents are marked down (the form of BM25 in integers). Rows of
    `items` with the same id, a null one included, are one query with the terms
    of all. A query whose terms no document has gives no rows. Documents with
    repeated ids are ranked each for itself."""
    spark = index.sparkSession
    stats = index.agg(F.count("*"), F.sum("length")).first()
    documents, total_length = stats[0], stats[1] or 0
    path, results = work_path(spark, "lexical-search"), "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], results).write.parquet(f"{path}/batch=0")
    for number, batch in enumerate(_batches(items) if documents else (), 1):
        # One number per term of a bounded batch of queries.
        found = index.select("terms").mapInArrow(_document_counts(batch.terms), "place int, documents long").groupBy("place").agg(F.sum("documents")).collect()
        having = np.zeros(len(batch.terms), dtype=np.int64)
        for place, n in found:
            having[place] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in having], dtype=np.int64)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        ids = F.broadcast(spark.createDataFrame(list(enumerate(batch.ids)), "item int, item_id long"))
        (
            index.mapInArrow(_search(batch, weights, documents, total_length, k), "item int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .join(ids, "item")
            .select("item_id", "rank", "doc_id", "score")
            .write.parquet(f"{path}/batch={number}")
        )
    return spark.read.schema(results).parquet(path).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best documents of `documents` for every item of `benchmark`."""
    return search_index(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
