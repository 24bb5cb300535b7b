"""Hashes of words and word shingles for whole batches of texts at once.

A word is a run of bytes other than space and the ASCII controls 9 to 13,
with A-Z lower-cased; other letters keep their case. All functions work on
the UTF-8 bytes of an Arrow string column with NumPy, less than a megabyte
at a time, so a very long text needs memory in proportion to itself alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 400_000
SLICE_ROWS = 500

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """One random 64-bit value per byte (a capital letter has that of its
    small one, white space has 0), and which bytes belong to words."""
    values = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    in_word = np.ones(256, dtype=bool)
    in_word[[9, 10, 11, 12, 13, 32]] = False
    values[~in_word] = 0
    return values, in_word


_VALUES, _IN_WORD = _byte_values()


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash factor and of its inverse modulo 2^64."""
    up, down = np.full(size, _FACTOR), np.full(size, _INVERSE)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand at most `rows` rows at a time to Python. Spark's
    default of 10,000 takes much memory when the rows are whole texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the row of the first text, the bytes of all, and
    the offsets of each text in them. A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for begin in range(0, len(column), SLICE_ROWS):
        texts = column.slice(begin, SLICE_ROWS).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
            yield begin + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in a run of texts, and the offsets of each
    text's words in that list. `powers` reach at least as far as `data`."""
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    in_word = _IN_WORD[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = in_word[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    up, down = powers
    sums = np.add.reduceat(_VALUES[data] * up[: len(data)], starts)
    return mix(sums * down[starts]), np.searchsorted(starts, offsets)


def hashed_chunks(
    column: pa.Array | pa.ChunkedArray, read_as: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as by `text_chunks`, each with its `word_hashes`. For other
    words, `read_as` names the byte to read for each of the 256 bytes."""
    powers = _powers(0)
    for first, data, offsets in text_chunks(column):
        data = data if read_as is None else read_as[data]
        if len(data) > len(powers[0]):
            powers = _powers(len(data))
        yield first, data, offsets, *word_hashes(data, offsets, powers)


def shingle_sets(column: pa.Array | pa.ChunkedArray, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every text its row and the sorted distinct hashes of its shingles
    of `words` words. A text with fewer words has its whole word sequence as
    its one shingle; a text without words has none."""
    factors = mix(np.arange(1, words + 1, dtype=np.uint64) * _FACTOR) | np.uint64(1)
    for first, _, offsets, hashes, bounds in hashed_chunks(column):
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for i in range(words):
            rolled += hashes[i : i + len(rolled)] * factors[i]
        rolled = mix(rolled)
        for row in range(len(offsets) - 1):
            begin, end = bounds[row], bounds[row + 1]
            if end - begin >= words:
                own = np.sort(rolled[begin : end - words + 1])
                keep = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield first + row, own[keep]
            elif end > begin:
                short = np.sum(hashes[begin:end] * factors[: end - begin], dtype=np.uint64)
                yield first + row, mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield first + row, np.empty(0, dtype=np.uint64)
