"""Typed input tables stored as Parquet, one file or folder per table under a
data folder: `articles`, `citations`, `article_updates`, `graph_lines`,
`timings`, `run_log_lines`, `cluster_shapes`.

Reads select only the columns a job needs, so Parquet column pruning and
filter pushdown apply.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import Graph, graph_from_tables
from linkrank.sources.storage import is_committed, is_directory, list_children


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: every Parquet file named like the table that
    lands in the data folder becomes input of a micro-batch."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def load_corpus(spark: SparkSession, data_dir: str) -> Graph:
    """The corpus citation graph of the `articles` and `citations` tables."""
    articles = read_table(spark, data_dir, "articles").select("article_id", "title")
    citations = read_table(spark, data_dir, "citations").select("src", "dst")
    return graph_from_tables(articles, citations)


def graph_lines(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """(`dataset`, `line_no`, `value`) of the harvested graph files, one file
    or all of them."""
    lines = read_table(spark, data_dir, "graph_lines").select("dataset", "line_no", "value")
    return lines if dataset is None else lines.where(lines.dataset == dataset)


def publish_partition(rows: DataFrame, table: str, partition: str) -> None:
    """Replace the rows of one partition (`column=value`) of a published table.

    The rows go to a new folder `version=<number>-<random>` of the partition.
    Spark writes its commit marker last, and `read_partitions` reads the newest
    version that has one, so a reader never meets half-written rows, and a
    writer that stops midway changes nothing. Earlier versions stay until they
    are cleaned up."""
    folder = f"{table.rstrip('/')}/{partition}"
    versions = [int(name.split("=")[1].split("-")[0]) for name in list_children(rows.sparkSession, folder) if name.startswith("version=")]
    rows.write.mode("errorifexists").parquet(f"{folder}/version={max(versions, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}")


def read_partitions(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest complete version of every partition of a published table."""
    table, newest = table.rstrip("/"), []
    for partition in list_children(spark, table):
        versions = sorted(v for v in list_children(spark, f"{table}/{partition}") if v.startswith("version="))
        newest += [f"{table}/{partition}/{v}" for v in versions if is_committed(spark, f"{table}/{partition}/{v}")][-1:]
    if not newest:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", table).parquet(*newest)
    return rows.select(*spark.createDataFrame([], schema).columns)
