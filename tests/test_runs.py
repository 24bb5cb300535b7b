import math

import pytest
from pyspark.sql import functions as F

from linkrank.operators.runs import (
    failed_run_report,
    latest_run_per_config,
    merge_runs,
    runs_summary,
    runtime_model,
    scalability_table,
    tag_experiment_batches,
)
from linkrank.sources.runs_text import (
    bad_run_lines,
    read_run_files,
    read_runs,
    write_runs_csv,
    write_runs_text,
)

RECORDS = ["(a,1.5,g.txt,w2)", "(a,2.5,g.txt,w2)", "(b,3.0,g.txt)", "b,4.0E-4,g.txt,w4"]


def lines(spark, values, file="results/weak/w2/job1/part-00000"):
    return spark.createDataFrame(
        [(file, i + 1, v) for i, v in enumerate(values)], "file string, line_no int, value string"
    )


def test_scalability_table_last_record_wins(spark):
    runs = merge_runs(read_runs(lines(spark, RECORDS)))
    got = {r["algorithm"]: (r["w2"], r["w4"]) for r in scalability_table(runs, ["w2", "w4"]).collect()}
    assert got == {"a": (2.5, 0.0), "b": (0.0, 0.0004)}


def test_bad_and_good_lines_cover_the_input(spark):
    values = RECORDS + ["", "   ", "java.lang.RuntimeException: boom", "(a,,g.txt,w2)", "(a,x1,g.txt)", "a,1", "(a,2.0,g.txt,w2)\r", "(a,2.0,g.txt,w2,extra)"]
    df = lines(spark, values)
    good = read_runs(df).collect()
    bad = bad_run_lines(df).collect()
    assert len(good) + len(bad) == len(values)
    assert {r["line_no"] for r in good} == {1, 2, 3, 4, 11}
    assert next(r for r in good if r["line_no"] == 3)["workers"] is None


def test_text_and_csv_writers_round_trip(spark, scratch):
    runs = spark.createDataFrame(
        [("standard", 4.0e-4, "graph_s.txt", "w2"), ("dense", 12345678.9, "data/graph_l.txt", None), ("sparse", 5.0, "g", "w4")],
        "algorithm string, seconds double, dataset string, workers string",
    )
    text = {r["value"] for r in write_runs_text(runs, f"{scratch}/t").collect()}
    assert text == {"(standard,4.0E-4,graph_s.txt,w2)", "(dense,1.23456789E7,data/graph_l.txt)", "(sparse,5.0,g,w4)"}
    with pytest.raises(Exception):
        write_runs_text(runs, f"{scratch}/t")
    back = read_runs(read_run_files(spark, f"{scratch}/t"))
    assert sorted((r["algorithm"], r["seconds"], r["dataset"], r["workers"]) for r in back.collect()) == sorted(
        (r["algorithm"], r["seconds"], r["dataset"], r["workers"]) for r in runs.collect()
    )
    write_runs_csv(runs, f"{scratch}/c")
    csv = {r["value"] for r in write_runs_csv(runs.limit(1), f"{scratch}/c").collect()}
    assert len(csv) == 1 and csv.pop().count(",") == 2


def test_experiment_batches(spark):
    df = lines(spark, ["(a,1.0,g,w2)"], "results/strong/w2/j/part-00000").unionByName(
        lines(spark, ["(a,2.0,g,w2)"], "results/weak/w2/j/part-00000")
    ).unionByName(lines(spark, ["(a,3.0,g,w2)"], "results/other/w2/j/part-00000"))
    got = {r["file"].split("/")[1]: r["batch"] for r in tag_experiment_batches(read_runs(df)).collect()}
    assert got == {"weak": 1, "strong": 2}


def timings(spark):
    from datetime import datetime

    rows = [
        (1, "standard", "g", "single", "ok", 10.0, datetime(2024, 1, 1)),
        (2, "standard", "g", "single", "ok", 8.0, datetime(2024, 1, 2)),
        (3, "standard", "g", "w2", "ok", 6.0, datetime(2024, 1, 1)),
        (4, "standard", "g", "w2", "ok", 5.0, datetime(2024, 1, 1)),
        (5, "standard", "g", "w4", "ok", 3.0, datetime(2024, 1, 3)),
        (6, "standard", "g", None, "ok", 7.0, datetime(2024, 1, 3)),
        (7, "standard", "g", "w2", "failed", None, datetime(2024, 1, 4)),
        (8, "standard", "g", "w2", "killed", None, datetime(2024, 1, 5)),
        (9, "standard", "g", "w2", "ok", None, datetime(2023, 1, 5)),
    ]
    return spark.createDataFrame(
        rows, "run_id long, algorithm string, dataset string, workers string, status string, seconds double, started_at timestamp"
    )


def test_summary_and_latest(spark):
    t = timings(spark)
    summary = {r["workers"]: r for r in runs_summary(t).collect()}
    assert summary["single"]["median_seconds"] == 9.0
    assert summary["w2"]["runs"] == 3 and summary["w2"]["median_seconds"] == 5.5
    assert summary[None]["runs"] == 1
    latest = {r["workers"]: r for r in latest_run_per_config(t).collect()}
    assert latest["w2"]["run_id"] == 4 and latest["single"]["seconds"] == 8.0
    failed = {r["workers"]: r for r in failed_run_report(t).collect()}
    assert failed["w2"]["failure_rate"] == pytest.approx(2 / 5)


def test_runtime_model_fits_a_plus_b_over_c(spark):
    shapes = spark.createDataFrame(
        [("single", 1, 4), ("w2", 2, 4), ("w4", 4, 4)], "label string, workers int, vcpus_per_worker int"
    )
    t = timings(spark)
    row = runtime_model(t, shapes).first()
    xs = [1 / 4, 1 / 4, 1 / 8, 1 / 8, 1 / 16]
    ys = [10.0, 8.0, 6.0, 5.0, 3.0]
    mx, my = sum(xs) / 5, sum(ys) / 5
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    a = my - b * mx
    res = sum((y - a - b * x) ** 2 for x, y in zip(xs, ys))
    tot = sum((y - my) ** 2 for y in ys)
    assert row["a"] == pytest.approx(a) and row["b"] == pytest.approx(b)
    assert row["rows"] == 5 and row["r2"] == pytest.approx(1 - res / tot)
