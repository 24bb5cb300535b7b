"""Bounded labelled samples and logistic fits shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shingles import use_small_batches
from linkrank.sources.storage import work_path


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(`text`, `label`, `half`) of about `max_rows` labelled documents at most.

    Whole texts; rows with a null label or text are left out. The sample
    depends on document ids alone, so reruns agree. `half` (0 or 1) splits it
    at random. It is stored in the shared folder because several passes read
    it."""
    spark = docs.sparkSession
    use_small_batches(spark)
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    rows = marked.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = marked.where(place < int(1_000_000 * min(1.0, max_rows / max(1, rows))))
    path = work_path(spark, "labelled")
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where("text IS NOT NULL")
        .select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)).cast("int").alias("half"))
    )
    sample.write.parquet(path)
    return spark.read.schema(sample.schema).parquet(path)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, intercept: bool = True, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method with an L2 penalty;
    the last one is the intercept (0 without one)."""
    x = np.column_stack([x, np.full(len(x), float(intercept))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
