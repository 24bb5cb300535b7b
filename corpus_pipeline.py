"""From raw documents to packed training sequences, in stages.

Each stage takes `(spark, docs, data_dir)`, where `docs` is what the stage
before it kept, and returns a DataFrame. All but the last return rows with the
columns of `docs`:

1. toxicity: toxic documents go.
2. quality: poor documents go.
3. near_duplicates: one document of each group of near copies stays.
4. mix: documents are left out or repeated until each source has its share.
5. pack: the words of every document get a place in a training sequence.

The two classifiers learn from the `labels` table in `data_dir`.

Stages decide about rows, not ids: rows without a `doc_id` and rows that share
one are kept, dropped or repeated each for itself. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.mixing import mix_sources
from linkrank.llm.ngram_join import near_duplicate_components
from linkrank.llm.packing import pack_documents
from linkrank.llm.quality import learn_quality, score_quality
from linkrank.llm.toxicity import score_toxicity, train_toxicity
from linkrank.llm.training import labelled_sample
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

MAX_LABELLED = 20_000
BROADCAST_ROWS = 500_000


def _stored(ids: DataFrame) -> DataFrame:
    """`ids` written to the shared folder and read back, with a hint to
    broadcast it only if it has few rows."""
    spark = ids.sparkSession
    path = work_path(spark, "ids")
    ids.write.parquet(path)
    ids = spark.read.schema(ids.schema).parquet(path)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with one more column that tells all rows apart, and its name: a
    copy of `doc_id` if that does, else a new number that is stored with the
    rows. No column of `docs` can have its name, which is longer than theirs."""
    key = max([*docs.columns, "row"], key=len) + "_key"
    found = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if found["rows"] == found["ids"]:
        return docs.withColumn(key, F.col("doc_id").cast("bigint")), key
    path = work_path(docs.sparkSession, "keyed")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key


def _as_ids(docs: DataFrame, key: str, *columns: str) -> DataFrame:
    return docs.select(F.col(key).alias("doc_id"), *columns)


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose `key` is not among the `doc_id` of `dropped`."""
    ids = _stored(dropped.select(F.col("doc_id").alias(key)))
    return docs.join(ids, key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = train_toxicity(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", MAX_LABELLED))
    rows, key = _with_keys(docs)
    return _without(rows, key, score_toxicity(_as_ids(rows, key, "text"), model).where("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    rows, key = _with_keys(docs)
    return _without(rows, key, score_quality(_as_ids(rows, key, "text"), model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Five-word shingles, similarity of 0.8 or more. Of each group the least
    `doc_id` stays, or the first row if ids are missing or repeated. Texts
    without words are nobody's copies."""
    rows, key = _with_keys(docs)
    groups = near_duplicate_components(_as_ids(rows, key, "text"), words=5, percent=80)
    return _without(rows, key, groups.where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document that the mix holds twice has two rows."""
    rows, key = _with_keys(docs)
    copies = mix_sources(_as_ids(rows, key, "text", "source")).where("copies > 0")
    copies = _stored(copies.select(F.col("doc_id").alias(key), F.sequence(F.lit(1), "copies").alias(f"{key}_copies")))
    joined = rows.join(copies, key)
    return joined.select(*docs.columns, F.explode(f"{key}_copies").alias(key)).drop(key)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table. Each stage's rows are written
    to the shared folder and read back, so a lost executor costs one stage at
    most."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
