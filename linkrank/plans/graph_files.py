"""Jobs over graph text files: parse, profile, quarantine and rank them.

The main job reads one graph file, reports its size, ranks it in each chosen
mode on the same loaded graph, returns the best articles of each mode with
their titles and writes one run record per mode with the time the mode took.
"""

from __future__ import annotations

import logging
import time
from urllib.parse import unquote
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph, graph_counts
from linkrank.operators.ordering import top_k, top_k_per_key, with_labels
from linkrank.operators.pagerank import DEFAULT_DAMPING, DEFAULT_ITERATIONS, MODES, links_for_modes, pagerank
from linkrank.operators.quality import graph_shape
from linkrank.sources import graph_text
from linkrank.sources.runs_text import read_run_files, read_runs, write_runs_csv, write_runs_text
from linkrank.sources.storage import list_children, path_exists, work_path
from linkrank.sources.tables import graph_lines

log = logging.getLogger(__name__)

LARGEST_DATASET = "graph_xl.txt"
DEFAULT_DATASET = LARGEST_DATASET
DEFAULT_WORKERS = "w4_std4"


def distributed_custom_mode(dataset: str) -> str:
    """The custom distributed algorithm: `sparse` on the largest graph file,
    `self_retaining` on the others."""
    return "sparse" if dataset.rsplit("/", 1)[-1] == LARGEST_DATASET else "self_retaining"


def algorithm_modes(name: str, dataset: str) -> list[str]:
    """Modes run for an algorithm or group name of the command line."""
    x = distributed_custom_mode(dataset)
    groups = {
        "distributed_custom": [x],
        "dense": ["dense"],
        "normalized": ["normalized"],
        "standard": ["standard"],
        "single_machine": ["dense", "normalized"],
        "distributed": [x, "standard"],
        "all": [x, "standard", "normalized", "dense"],
    }
    if name not in groups:
        raise ValueError(f"unknown algorithm or group {name!r}; choose one of {', '.join(groups)}")
    return groups[name]


def parse_graph(lines: DataFrame, keys: Sequence[str] = (), on_error: str = "drop") -> Graph:
    """Vertex and edge rows of graph text lines, persisted so that every mode
    reuses one parse."""
    k = list(keys)
    vertices = graph_text.read_vertices(lines, on_error).select(*k, "id", "label")
    edges = graph_text.read_edges(lines, on_error).select(*k, "src", "dst")
    return Graph(
        vertices.persist(StorageLevel.MEMORY_AND_DISK),
        edges.persist(StorageLevel.MEMORY_AND_DISK),
        tuple(k),
    )


def release(graph: Graph) -> None:
    graph.vertices.unpersist()
    graph.edges.unpersist()


def rank_parsed_graph(
    graph: Graph,
    modes: Sequence[str],
    k: int = 3,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
    skip_unfit: bool = False,
) -> tuple[DataFrame, list[tuple[str, float]]]:
    """Rank one loaded graph in each mode; returns the top k of every mode with
    labels (`mode`, `position`, `id`, `label`, `rank`) and the seconds each
    mode took. A mode whose conditions the graph does not meet fails the job,
    or has neither rows nor seconds with `skip_unfit`."""
    n = graph.vertex_count()
    pairs = links_for_modes(graph, n)
    # Shared by all modes, so it is ready before the first one is timed.
    if isinstance(pairs, DataFrame):
        pairs.count()
    seconds = []
    tops = [graph.spark.createDataFrame([], "mode string, position int, id long, label string, rank double")]
    for mode in modes:
        started = time.perf_counter()
        try:
            ranks = pagerank(graph, mode, iterations=iterations, damping=damping, n=n, pairs=pairs)
        except ValueError as unfit:
            if not skip_unfit:
                raise
            log.warning("mode %s left out: %s", mode, unfit)
            continue
        seconds.append((mode, time.perf_counter() - started))
        top = with_labels(top_k(ranks, k), graph.vertices)
        tops.append(top.select(F.lit(mode).alias("mode"), "position", "id", "label", "rank"))
    result = tops[0]
    for t in tops[1:]:
        result = result.unionByName(t)
    result = result.checkpoint(eager=True)
    pairs.unpersist()
    return result, seconds


def rank_graph_lines(
    lines: DataFrame,
    modes: Sequence[str] = MODES,
    k: int = 3,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Parse one graph file's lines (malformed lines dropped), report its
    counts, rank it in every mode and return (top rows, run records)."""
    graph = parse_graph(lines)
    counts = graph_counts(graph).first()
    log.info("graph has %d vertex rows and %d edge rows", counts["vertex_rows"], counts["edge_rows"])
    top, seconds = rank_parsed_graph(graph, modes, k, damping, iterations)
    release(graph)
    spark = lines.sparkSession
    runs = spark.createDataFrame(
        [(mode, float(s)) for mode, s in seconds], "algorithm string, seconds double"
    )
    return top, runs


def rank_graph_file(
    spark: SparkSession,
    data_dir: str,
    dataset: str = DEFAULT_DATASET,
    modes: Sequence[str] = MODES,
    k: int = 3,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
    log_path: str | None = None,
) -> DataFrame:
    """The main job: rank one graph file in each chosen mode and return the k
    best articles per mode with their titles. One run record per mode
    (algorithm,seconds,dataset) replaces the previous log at `log_path`."""
    for m in modes:
        if m not in MODES:
            raise ValueError(f"unknown ranking mode {m!r}")
    top, runs = rank_graph_lines(graph_lines(spark, data_dir, dataset), modes, k, damping, iterations)
    path = log_path or work_path(spark, "run-log")
    write_runs_csv(runs.withColumn("dataset", F.lit(dataset)), path, mode="overwrite")
    return top


def rank_by_algorithm_group(
    spark: SparkSession,
    data_dir: str,
    name: str = "distributed_custom",
    dataset: str = DEFAULT_DATASET,
    log_path: str | None = None,
) -> DataFrame:
    """Rank one graph file with the modes named by an algorithm or group name
    (`distributed_custom`, `dense`, `normalized`, `standard`,
    `single_machine`, `distributed`, `all`). Unknown names fail before any
    data is read."""
    modes = algorithm_modes(name, dataset)
    return rank_graph_file(spark, data_dir, dataset, modes, log_path=log_path)


def cluster_rank_job(
    spark: SparkSession,
    data_dir: str,
    dataset: str = DEFAULT_DATASET,
    output: str | None = None,
    workers: str = DEFAULT_WORKERS,
) -> DataFrame:
    """Cluster run of the main job: rank one file in `standard` and the custom
    distributed mode, write one tuple-form record per mode labelled with the
    cluster into a single file under `output` (which must not exist), and
    return the records as read back."""
    output = output or work_path(spark, "cluster-runs")
    if path_exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")
    modes = ["standard", distributed_custom_mode(dataset)]
    _, runs = rank_graph_lines(graph_lines(spark, data_dir, dataset), modes)
    name = dataset.rsplit("/", 1)[-1]
    records = runs.select("algorithm", "seconds", F.lit(name).alias("dataset"), F.lit(workers).alias("workers"))
    write_runs_text(records, output)
    return read_runs(read_run_files(spark, output)).select("algorithm", "seconds", "dataset", "workers")


def rank_all_datasets(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    damping: float = DEFAULT_DAMPING,
    iterations: int = DEFAULT_ITERATIONS,
    log_path: str | None = None,
) -> DataFrame:
    """Rank every graph file as its own graph in one loop (the file name keys
    the graphs, so no rank crosses files) and return the k best articles of
    each in standard mode. The run log gets one record per file; files ranked
    together share the loop's elapsed time."""
    graph = parse_graph(graph_lines(spark, data_dir), keys=["dataset"])
    started = time.perf_counter()
    ranks = pagerank(graph, "standard", iterations=iterations, damping=damping)
    elapsed = time.perf_counter() - started
    top = with_labels(top_k_per_key(ranks, ["dataset"], k), graph.vertices, ["dataset"])
    top = top.select("dataset", "position", "id", "label", "rank").checkpoint(eager=True)
    runs = top.select("dataset").distinct().select(
        F.lit("standard").alias("algorithm"), F.lit(elapsed).alias("seconds"), "dataset"
    )
    write_runs_csv(runs, log_path or work_path(spark, "run-log"), mode="overwrite")
    release(graph)
    return top


def read_edges_job(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed edges of every graph file (malformed lines dropped by default)."""
    return graph_text.read_edges(graph_lines(spark, data_dir), on_error)


def read_vertices_job(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed vertices of every graph file (malformed lines dropped by default)."""
    return graph_text.read_vertices(graph_lines(spark, data_dir), on_error)


def bad_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed edge or vertex line of the graph files."""
    return graph_text.bad_graph_lines(graph_lines(spark, data_dir))


def graph_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each graph file: vertices, edges and their irregularities."""
    lines = graph_lines(spark, data_dir)
    graph = parse_graph(lines, keys=["dataset"])
    files = lines.select("dataset").distinct()
    # A file may have neither vertices nor edges.
    profile = files.join(graph_shape(graph), "dataset", "left").na.fill(0).checkpoint()
    release(graph)
    return profile


def load_graph_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the graph files into typed tables under `output`, partitioned by
    file: `vertices` (dataset, id, label), `edges` (dataset, src, dst) and
    `quarantine` (dataset, line_no, value, kind) for malformed lines. A rerun
    replaces the partitions of the files it loads. Returns the line counts per
    file."""
    output = output or work_path(spark, "graph-tables")
    lines = graph_lines(spark, data_dir)
    parsed = graph_text.parse_graph_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    valid = ~F.col("malformed")
    tables = {
        "vertices": parsed.where((F.col("kind") == graph_text.VERTEX) & valid).select("dataset", "id", "label"),
        "edges": parsed.where((F.col("kind") == graph_text.EDGE) & valid).select("dataset", "src", "dst"),
        "quarantine": parsed.where(F.col("malformed")).select("dataset", "line_no", "value", "kind"),
    }
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dataset")
            .parquet(f"{output}/{name}")
        )
    profile = parsed.groupBy("dataset").agg(
        F.count_if((F.col("kind") == graph_text.VERTEX) & valid).alias("vertex_rows"),
        F.count_if((F.col("kind") == graph_text.EDGE) & valid).alias("edge_rows"),
        F.count_if(F.col("kind").isNull()).alias("ignored_lines"),
        F.count_if(F.col("malformed")).alias("bad_lines"),
    ).checkpoint(eager=True)
    parsed.unpersist()
    # Rows that a file had before and has no more: its partition becomes empty.
    for name, rows in (("vertices", "vertex_rows"), ("edges", "edge_rows"), ("quarantine", "bad_lines")):
        gone = {r["dataset"] for r in profile.where(F.col(rows) == 0).select("dataset").collect()}
        for folder in list_children(spark, f"{output}/{name}"):
            if folder.startswith("dataset=") and unquote(folder.removeprefix("dataset=")) in gone:
                tables[name].drop("dataset").limit(0).write.mode("overwrite").parquet(f"{output}/{name}/{folder}")
    return profile
