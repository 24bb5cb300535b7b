"""Write behaviour of the jobs: refusing an existing folder, replacing a log,
reruns that replace instead of adding, and early rejection of bad names."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.plans import graph_files
from linkrank.sources.runs_text import read_run_files, read_runs


def test_cluster_job_writes_one_file_and_refuses_an_existing_folder(spark, small_dir, scratch):
    out = os.path.join(scratch, "cluster")
    rows = graph_files.cluster_rank_job(spark, small_dir, output=out, workers="w2_std4").collect()
    assert sorted(r["algorithm"] for r in rows) == ["sparse", "standard"]
    assert all(r["dataset"] == "graph_xl.txt" and r["workers"] == "w2_std4" and r["seconds"] > 0 for r in rows)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    with pytest.raises(FileExistsError):
        graph_files.cluster_rank_job(spark, small_dir, output=out)


def test_main_job_replaces_its_run_log(spark, small_dir, scratch):
    log = os.path.join(scratch, "log")
    for _ in range(2):
        top = graph_files.rank_graph_file(spark, small_dir, "graph_s.txt", ["standard", "dense"], log_path=log)
    runs = read_runs(read_run_files(spark, log)).collect()
    assert sorted(r["algorithm"] for r in runs) == ["dense", "standard"]
    assert {r["dataset"] for r in runs} == {"graph_s.txt"} and all(r["workers"] is None for r in runs)
    assert {r["mode"] for r in top.collect()} == {"standard", "dense"}


def test_unknown_algorithm_name_fails_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        graph_files.rank_by_algorithm_group(spark, os.path.join(scratch, "no-such-folder"), name="fastest")


def test_reloading_graph_tables_replaces_rows(spark, small_dir, scratch):
    out = os.path.join(scratch, "tables")
    first = {r["dataset"]: r for r in graph_files.load_graph_tables(spark, small_dir, out).collect()}
    graph_files.load_graph_tables(spark, small_dir, out)
    edges = spark.read.parquet(f"{out}/edges").groupBy("dataset").count().collect()
    assert {r["dataset"]: r["count"] for r in edges} == {d: r["edge_rows"] for d, r in first.items() if r["edge_rows"]}
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantine == sum(r["bad_lines"] for r in first.values())
