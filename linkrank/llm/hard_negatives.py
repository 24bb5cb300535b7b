"""Mining hard negatives for training embedding models.

For an anchor and one of its positives (a near vector with the same label) a
hard negative is a vector with another label that is almost as near. Scores are
inner products. Most pairs are ruled out by short summaries: every vector is cut
into segments, and the mean and deviation of each are stored. The inner product
of two segments lies within (product of the means +- product of the deviations)
times their length. A few long segments rule out pairs first, more and shorter
ones refine the bounds of the rest, and only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.vectors import larger_tables, matrix, usable_vectors
from linkrank.sources.storage import work_path

ANCHORS = 5_000
STEP_ROWS = 8_192
STEP_ANCHORS = 256
SEGMENTS = (4, 16)
# Scores are integers, so bounds with an error below a half lose nothing.
MARGIN = 0.5

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _starts(width: int, segments: int) -> np.ndarray:
    return np.unique(np.linspace(0, width, segments, endpoint=False).astype(int))


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of each row, both times the square
    root of the segment's length, so that their products add up to bounds."""
    starts = _starts(x.shape[1], segments)
    length = np.diff([*starts, x.shape[1]])
    mean = np.add.reduceat(x, starts, axis=1) / length
    left = x - np.repeat(mean, length, axis=1)
    return mean * np.sqrt(length), np.sqrt(np.add.reduceat(left * left, starts, axis=1))


@dataclass
class Vectors:
    """Rows of the stored table: ids, labels, components, and means and
    deviations from few to many segments."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def _read(table: pa.Table, segments: Sequence[int]) -> Vectors:
    x = matrix(table["vector"])
    stored, levels, at = matrix(table["summary"]), [], 0
    for count in segments:
        size = len(_starts(x.shape[1], count))
        levels.append((stored[:, at : at + size], stored[:, at + size : at + 2 * size]))
        at += 2 * size
    return Vectors(table["vec_id"].to_numpy(), table["label"].to_numpy(), x, levels)


def _summarise(segments: Sequence[int], scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * matrix(batch.column(2)))
            summary = np.concatenate([part for count in segments for part in summaries(x, count)], axis=1)
            lists = [pa.array(list(values), pa.list_(pa.float64())) for values in (x, summary)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], names=["vec_id", "label", "vector", "summary"])

    return run


def _best_within(anchors: Vectors, windows: list[np.ndarray], same_label: bool, k: int, segments: Sequence[int]):
    """For every anchor and each of its `windows` (least and greatest score) the
    task's `k` best rows with the anchor's label, or with another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, dtype=np.int64)
        best = [[(nothing, nothing)] * len(own) for own in windows]  # ids and scores, best first

        def least(anchor: int) -> np.ndarray:
            """The score that a row needs for each window now."""
            floor = [score[-1] if len(score) == k else -np.inf for _, score in best[anchor]]
            return np.maximum(windows[anchor][:, 0], floor)

        for table in larger_tables(batches, STEP_ROWS):
            rows = _read(table, segments)
            for begin in range(0, len(anchors.ids), STEP_ANCHORS):
                part = slice(begin, begin + STEP_ANCHORS)
                (mean, deviation), (row_mean, row_deviation) = (v[part] for v in anchors.levels[0]), rows.levels[0]
                middle, spread = mean @ row_mean.T, deviation @ row_deviation.T + MARGIN
                fits = (anchors.labels[part, None] == rows.labels) == same_label
                for anchor in range(begin, min(begin + STEP_ANCHORS, len(anchors.ids))):
                    if not len(windows[anchor]):
                        continue
                    needed, most, i = least(anchor), windows[anchor][:, 1].max(), anchor - begin
                    near = np.flatnonzero(fits[i] & (middle[i] + spread[i] >= needed.min()) & (middle[i] - spread[i] <= most))
                    for (means, deviations), (row_means, row_deviations) in zip(anchors.levels[1:], rows.levels[1:], strict=True):
                        centre, margin = row_means[near] @ means[anchor], row_deviations[near] @ deviations[anchor] + MARGIN
                        near = near[(centre + margin >= needed.min()) & (centre - margin <= most)]
                    near = near[rows.ids[near] != anchors.ids[anchor]]
                    if not len(near):
                        continue
                    score = np.rint(rows.x[near] @ anchors.x[anchor]).astype(np.int64)
                    for window, (_, high) in enumerate(windows[anchor]):
                        hits = (score >= needed[window]) & (score <= high)
                        if hits.any():
                            ids = np.append(best[anchor][window][0], rows.ids[near[hits]])
                            scores = np.append(best[anchor][window][1], score[hits])
                            order = np.lexsort((ids, -scores))[:k]
                            best[anchor][window] = (ids[order], scores[order])
        found = [(a, w, ids, scores) for a, own in enumerate(best) for w, (ids, scores) in enumerate(own) if len(ids)]
        sizes = [len(ids) for _, _, ids, _ in found]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat([a for a, *_ in found], sizes) if found else [], pa.int32()),
                pa.array(np.repeat([w for _, w, *_ in found], sizes) if found else [], pa.int32()),
                pa.array(np.concatenate([ids for *_, ids, _ in found]) if found else [], pa.int64()),
                pa.array(np.concatenate([scores for *_, scores in found]) if found else [], pa.int64()),
            ],
            names=["anchor", "window", "vec_id", "score"],
        )

    return run


def _best(vectors: DataFrame, anchors: Vectors, windows: list[np.ndarray], same_label: bool, k: int, segments: Sequence[int]) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "vec_id")
    found = vectors.mapInArrow(_best_within(anchors, windows, same_label, k, segments), "anchor int, window int, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    segments: Sequence[int] = SEGMENTS,
) -> DataFrame:
    """(`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`,
    `negative_score`): hard negatives for every row of `table` for which
    `is_anchor` (over `vec_id`) holds.

    `table` has `vec_id`, `label` and `embedding`; other columns are ignored.
    A component x counts as floor(`scale` * x), so scores are exact integers
    (up to 2^53). An anchor's positives are the `positives` best other rows with
    its label. The negatives of a positive are the `negatives` best rows with
    another label that score within `percent` of the positive's score. Ties go
    to the smaller `vec_id`. All rows are searched; fewer are returned only
    where fewer fit, and none for a positive with a negative score.

    Rows with a null id or label and those with a null vector, null or
    non-finite components or an unusual length take no part. Of rows with the
    same `vec_id` one counts, the least by label and vector.

    Anchors are taken in groups of bounded size; each group travels to the
    stored vectors, which stay where they are."""
    spark = table.sparkSession
    path = work_path(spark, "hard-negatives")
    usable = usable_vectors(table.select("vec_id", "label", "embedding").where("label IS NOT NULL"), zeros=True, keep=["label"])
    rows = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row"))
    stored = rows.select("vec_id", "row.label", "row.vector").mapInArrow(
        _summarise(segments, scale), "vec_id long, label long, vector array<double>, summary array<double>"
    )
    stored.write.parquet(f"{path}/vectors")
    vectors = spark.read.schema(stored.schema).parquet(f"{path}/vectors")
    groups = -(-vectors.where(is_anchor).count() // ANCHORS)
    spark.createDataFrame([], RESULT).write.parquet(f"{path}/found/group=0")
    for group in range(groups):
        anchors = _read(vectors.where(is_anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)).toArrow(), segments)
        if not len(anchors.ids):
            continue
        every = np.array([[-np.inf, np.inf]])
        own: list[list[tuple[int, int]]] = [[] for _ in anchors.ids]
        for r in _best(vectors, anchors, [every] * len(own), True, positives, segments).orderBy("anchor", "rank").collect():
            own[r["anchor"]].append((r["vec_id"], r["score"]))
        low, high = percent
        windows = [np.array([(-(-low * s // 100), high * s // 100) for _, s in found], dtype=float).reshape(-1, 2) for found in own]
        pairs = spark.createDataFrame(
            [(a, w, int(anchors.ids[a]), i, s) for a, found in enumerate(own) for w, (i, s) in enumerate(found)],
            "anchor int, window int, anchor_id long, positive_id long, positive_score long",
        )
        (
            _best(vectors, anchors, windows, False, negatives, segments)
            .join(F.broadcast(pairs), ["anchor", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            .write.parquet(f"{path}/found/group={group + 1}")
        )
    return spark.read.schema(RESULT).parquet(f"{path}/found").drop("group")
