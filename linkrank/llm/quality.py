"""Document quality from pairwise preferences (a Bradley-Terry model).

A text is described by a few measures of its whole content: how much it
repeats itself, how much of it is symbols, digits or capitals, and how long
its words are. From pairs of a preferred and a rejected document a logistic
loss on the difference of their measures learns a weight for each; the
weighted sum is the document's strength. A quantile of the strengths, at the
share of rejected documents, is the threshold between good and poor. Every
labelled document takes part in both; the tasks hold the pairs, and only sums
over them leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.shingles import hashed_chunks, use_small_batches
from linkrank.llm.training import fold
from linkrank.operators.ordering import ordered_positions
from linkrank.sources.storage import shared_dir
from linkrank.sources.tables import read_table

CLASSES = {
    "capitals": np.isin(np.arange(256), np.arange(65, 91)),
    "digits": np.isin(np.arange(256), np.arange(48, 58)),
    "symbols": np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    "marks": np.isin(np.arange(256), list(b".,;:?'\"()-")),
    "breaks": np.isin(np.arange(256), [10, 13]),
}
MEASURES = [*CLASSES, "much_capitals", "much_symbols", "distinct", "repeated", "much_repeated", "pairs", "word_length", "length", "short"]


def text_measures(column: pa.Array) -> np.ndarray:
    """One row of `MEASURES` per text; a text without words has them all 0
    except `short`."""
    out = np.zeros((len(column), len(MEASURES)))
    for first, data, offsets, hashes, bounds in hashed_chunks(column):
        size = np.maximum(np.diff(offsets), 1)
        n = np.diff(bounds)
        some = np.maximum(n, 1)
        shares = {}
        for name, members in CLASSES.items():
            running = np.append(0, np.cumsum(members[data], dtype=np.int32))
            shares[name] = np.diff(running[offsets]) / size
        same = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1])))
        repeated = np.maximum(0, same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])]) / some
        distinct, pairs = np.zeros(len(n)), np.zeros(len(n))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b > a:
                own = hashes[a:b]
                distinct[i] = (np.diff(np.sort(own)) != 0).sum() + 1
                two = np.sort(own[1:] * np.uint64(3) + own[:-1])
                pairs[i] = ((np.diff(two) != 0).sum() + 1) / max(1, len(two))
        columns = [
            *shares.values(),
            np.tanh(10 * shares["capitals"]),
            np.tanh(20 * shares["symbols"]),
            # Longer texts have fewer distinct words for their length (Heaps).
            np.where(n > 0, distinct / some**0.8, 0),
            repeated,
            np.tanh(10 * repeated),
            pairs,
            np.where(n > 0, np.log(size / some), 0),
            np.log1p(n) / 10,
            n < 5,
        ]
        out[first : first + len(n)] = np.where((n > 0)[:, None], np.column_stack(columns), 0)
        out[first : first + len(n), -1] = n < 5
    return out


@dataclass
class QualityModel:
    """Strength = measures @ weights; `threshold` is the strength that gets
    the score `cut`."""

    weights: np.ndarray
    threshold: float = 0.0
    cut: float = 0.7

    def scores(self, measures: np.ndarray) -> np.ndarray:
        above = measures @ self.weights - self.threshold + np.log(self.cut / (1 - self.cut))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def measured_texts(docs: DataFrame, key: str) -> DataFrame:
    """(`key`, `measures`) for every row of `docs` with a `text`."""
    use_small_batches(docs.sparkSession)
    rows = docs.where("text IS NOT NULL").select(key, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = pa.array(list(text_measures(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), measures], names=[key, "measures"])

    return rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, measures array<double>")


def _compared(good: DataFrame, poor: DataFrame, n_good: int, n_poor: int, rivals: int) -> DataFrame:
    """(`difference`) of the measures of preferred and rejected documents: every
    document of either side meets `rivals` random ones of the other."""

    def meet(some: DataFrame, others: DataFrame, n: int) -> DataFrame:
        draws = F.explode(F.sequence(F.lit(1), F.lit(rivals))).alias("draw")
        drawn = some.select("place", "measures", draws).select("measures", (F.pmod(F.xxhash64("place", "draw"), F.lit(n)) + 1).alias("place"))
        return drawn.join(others.select("place", F.col("measures").alias("other")), "place")

    won = meet(good, poor, n_poor).select(F.zip_with("measures", "other", lambda a, b: a - b).alias("difference"))
    return won.unionByName(meet(poor, good, n_good).select(F.zip_with("other", "measures", lambda a, b: a - b).alias("difference")))


def _preference_weights(pairs: DataFrame, penalty: float = 3.0, steps: int = 50) -> np.ndarray:
    """Weights under which the preferred document of each pair is the stronger
    one: a logistic fit by Newton's method, whose sums are made in the tasks."""
    w = np.zeros(len(MEASURES))
    for _ in range(steps):

        def sums(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(w) + 1, len(w)))
            for batch in batches:
                x = batch.column(0).flatten().to_numpy().reshape(-1, len(w))
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total[0] += x.T @ (p - 1)
                total[1:] += (x * (p * (1 - p))[:, None]).T @ x
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

        parts = sorted(row[0] for row in pairs.mapInArrow(sums, "sums array<double>").collect())
        total = np.sum(parts, axis=0).reshape(-1, len(w))
        step = np.linalg.solve(total[1:] + penalty * np.eye(len(w)), total[0] + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(measured: DataFrame, pairs: int = 60_000, cut: float = 0.7) -> QualityModel:
    """Learn from labelled `measures` (`measures`, `label`): documents of label 1
    are preferred to those of label 0. Every document is compared with three
    random ones of the other label, or with more to get `pairs` pairs. Without
    both labels all texts score alike, at `cut`."""
    shared_dir(measured.sparkSession)
    measured = measured.select("measures", (F.col("label") == 1).alias("good")).where("good IS NOT NULL")
    # Places depend on the measures alone, so reruns agree.
    placed = ordered_positions(measured, [F.col("measures").asc()], ["good"], "place").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {row["good"]: row["count"] for row in placed.groupBy("good").count().collect()}
    n_good, n_poor = sizes.get(True, 0), sizes.get(False, 0)
    if not n_good or not n_poor:
        placed.unpersist()
        return QualityModel(np.zeros(len(MEASURES)), 0.0, cut)
    rivals = max(3, math.ceil(pairs / (n_good + n_poor)))
    compared = _compared(placed.where("good"), placed.where("NOT good"), n_good, n_poor, rivals).persist(StorageLevel.MEMORY_AND_DISK)
    weights = _preference_weights(compared)
    compared.unpersist()

    # The two strengths on either side of the share of rejected documents.
    strength = F.aggregate(F.zip_with("measures", F.lit(weights.tolist()), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    ordered = ordered_positions(placed.select(strength.alias("strength")), [F.col("strength").asc()])
    at = (n_good + n_poor - 1) * n_poor / (n_good + n_poor)
    beside = ordered.where(F.col("position").isin(math.floor(at) + 1, math.ceil(at) + 1)).agg(F.avg("strength")).first()[0]
    placed.unpersist()
    return QualityModel(weights, float(beside), cut)


def train_quality(sample: DataFrame, pairs: int = 60_000, cut: float = 0.7) -> QualityModel:
    """`fit_quality` for labelled texts (`text`, `label`)."""
    return fit_quality(measured_texts(sample, "label"), pairs, cut)


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all `docs` (`doc_id`, `text`) that have a `quality` in `labels`
    (`doc_id`, `quality`). Only measures are joined with labels, not texts."""
    marked = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("label"))
    return fit_quality(measured_texts(docs, "doc_id").join(marked, "doc_id"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(`doc_id`, `score`, `predicted`) for every row of `docs` (`doc_id`,
    `text`): the score grows with the document's strength, and `predicted` is
    1 from the model's threshold on. Null texts count as empty ones."""
    use_small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(text_measures(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= model.cut).cast("int"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all `documents`; learn from `labels.quality` of three folds of
    four, from every labelled document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
