"""Scaling reports over run records and the experiment tracker.

Run records (`algorithm`, `seconds`, `dataset`, `workers`) come from log
lines; "the last record wins" needs an order, which the records carry as
(`batch`, `file`, `line_no`). Tracker runs (`timings`) carry a status, a start
time and a unique run id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import ordered_positions

EXPERIMENTS = ("weak", "strong", "vertical", "local")

# Cluster labels of the three scaling experiments, as columns of their reports.
WEAK_LABELS = ("single", "w2_std4", "w3_std4", "w4_std4", "w5_std4")
STRONG_LABELS = ("w2_std4", "w2_std8", "w4_std4", "w5_std4", "w4_std8")
VERTICAL_LABELS = ("w2_std4", "w2_std8", "w4_std4", "w4_std8")
OVERALL_LABELS = ("single", "w2_std4", "w2_std8", "w4_std4")

SINGLE = "single"


def experiment_of(file: Column) -> Column:
    """The experiment named by a log path that ends in
    `<experiment>/<label>/<job>/<file>`, wherever its folder lies; null for a
    shorter path."""
    return F.try_element_at(F.split(file, "/", -1), F.lit(-4))


def merge_runs(*runs: DataFrame) -> DataFrame:
    """Concatenate run tables in the order given, tagging each row with its
    1-based `batch`. Nothing is deduplicated."""
    if not runs:
        raise ValueError("merge_runs needs at least one run table")
    tagged = [r.select(F.lit(i).cast("int").alias("batch"), *r.columns) for i, r in enumerate(runs, start=1)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def tag_experiment_batches(runs: DataFrame, experiments: Sequence[str] = EXPERIMENTS) -> DataFrame:
    """Tag records read from all log files with the batch of their experiment
    (1 for the first name in `experiments`, ...); records of other experiments
    are left out. Equivalent to `merge_runs` over one table per experiment,
    with a single scan."""
    exp = experiment_of(F.col("file"))
    batch = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(experiments, start=1))):
        batch = F.when(exp == name, F.lit(i)).otherwise(batch)
    return runs.select(batch.alias("batch"), *runs.columns).where(F.col("batch").isNotNull())


def scalability_table(
    runs: DataFrame,
    labels: Sequence[str],
    order_by: Sequence[str] = ("batch", "file", "line_no"),
) -> DataFrame:
    """Seconds by algorithm (rows) and cluster label (one column per label).

    A cell holds the seconds of the last record of that algorithm and label,
    last by `order_by`; 0.0 when there is none. Records whose label is not
    listed (or null) are left out, and so are algorithms without any listed
    label. The dataset is ignored."""
    labels = list(labels)
    last = F.max_by(F.col("seconds"), F.struct(*[F.col(c) for c in order_by]))
    return (
        runs.where(F.col("workers").isin(labels))
        .groupBy("algorithm")
        .pivot("workers", labels)
        .agg(last)
        .na.fill(0.0, labels)
        .select("algorithm", *[F.col(f"`{c}`").cast("double").alias(c) for c in labels])
    )


# ---------------------------------------------------------------- tracker runs

CONFIG = ("algorithm", "dataset", "workers")


def successful(timings: DataFrame) -> DataFrame:
    return timings.where(F.col("status") == "ok")


def runs_summary(timings: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact median of successful seconds per
    (algorithm, dataset, workers); null workers form their own group. `runs`
    counts every successful row; the statistics skip rows without seconds.

    The median is taken from a distributed numbering of each group's sorted
    seconds, so no group's values are ever gathered in one place."""
    ok = successful(timings).select(*CONFIG, "seconds", "run_id")
    stats = ok.groupBy(*CONFIG).agg(
        F.count("*").alias("runs"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.count("seconds").alias("_valued"),
    )
    keyed = ok.where(F.col("seconds").isNotNull()).withColumn("_cfg", F.struct(*[F.col(c) for c in CONFIG]))
    pos = ordered_positions(
        keyed.select("_cfg", F.col("seconds"), F.col("run_id").alias("id")),
        [F.col("seconds").asc(), F.col("id").asc()],
        ["_cfg"],
        "_pos",
    )
    sizes = stats.select(F.struct(*[F.col(c) for c in CONFIG]).alias("_cfg"), "_valued")
    middle = (
        pos.join(sizes, "_cfg")
        .where(
            (F.col("_pos") == F.floor((F.col("_valued") + 1) / 2))
            | (F.col("_pos") == F.ceil((F.col("_valued") + 1) / 2))
        )
        .groupBy("_cfg")
        .agg(F.avg("seconds").alias("median_seconds"))
        .select(*[F.col(f"_cfg.{c}").alias(c) for c in CONFIG], "median_seconds")
    )
    cond = [stats[c].eqNullSafe(middle[c]) for c in CONFIG]
    return stats.join(middle, cond, "left").select(
        *[stats[c] for c in CONFIG],
        F.col("runs").cast("bigint"),
        "min_seconds",
        "max_seconds",
        "mean_seconds",
        "median_seconds",
    )


def latest_run_per_config(timings: DataFrame) -> DataFrame:
    """The successful run with the latest start per (algorithm, dataset,
    workers), ties broken by the greater run id."""
    pick = F.max_by(
        F.struct("run_id", "started_at", "seconds"), F.struct("started_at", "run_id")
    ).alias("last")
    return (
        successful(timings)
        .groupBy(*CONFIG)
        .agg(pick)
        .select(*CONFIG, "last.run_id", "last.started_at", "last.seconds")
    )


def speedup_table(timings: DataFrame) -> DataFrame:
    """Speed-up of each cluster label over the latest single-machine run of the
    same algorithm and dataset: base_seconds / seconds."""
    latest = latest_run_per_config(timings)
    base = latest.where(F.col("workers") == SINGLE).select(
        "algorithm", "dataset", F.col("seconds").alias("base_seconds")
    )
    return (
        latest.where(F.col("workers").isNotNull() & (F.col("workers") != SINGLE))
        .join(base, ["algorithm", "dataset"])
        .select(
            "algorithm",
            "dataset",
            "workers",
            "base_seconds",
            "seconds",
            (F.col("base_seconds") / F.col("seconds")).alias("speedup"),
        )
    )


def cluster_vcpus(shapes: DataFrame) -> DataFrame:
    """Total virtual CPUs per cluster label."""
    return shapes.select("label", (F.col("workers") * F.col("vcpus_per_worker")).cast("int").alias("vcpus"))


def scaling_efficiency(timings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Speed-up divided by the growth in total virtual CPUs over the
    single-machine shape, for labels that have a cluster shape."""
    vcpus = cluster_vcpus(shapes)
    base = vcpus.where(F.col("label") == SINGLE).select(F.col("vcpus").alias("base_vcpus"))
    return (
        speedup_table(timings)
        .join(vcpus, F.col("workers") == F.col("label"))
        .crossJoin(F.broadcast(base))
        .select(
            "algorithm",
            "dataset",
            "workers",
            "vcpus",
            "speedup",
            (F.col("speedup") / (F.col("vcpus") / F.col("base_vcpus"))).alias("efficiency"),
        )
    )


def failed_run_report(timings: DataFrame) -> DataFrame:
    """All runs, failed runs, killed runs and their share per (algorithm,
    workers); null workers form their own group."""
    return timings.groupBy("algorithm", "workers").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "killed").alias("killed"),
    ).withColumn("failure_rate", (F.col("failed") + F.col("killed")) / F.col("runs"))


def runtime_model(timings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Least-squares fit of seconds = a + b / c per (algorithm, dataset), with
    c the total virtual CPUs of the run's cluster shape; runs without seconds
    cannot be fitted and are not training rows. Pairs whose runs all
    used one cluster size are left out; r2 = 1 - residual / total sum of
    squares, null when all seconds are equal."""
    train = (
        successful(timings)
        .where(F.col("seconds").isNotNull())
        .join(cluster_vcpus(shapes), F.col("workers") == F.col("label"))
        .select("algorithm", "dataset", F.col("seconds").alias("y"), (F.lit(1.0) / F.col("vcpus")).alias("x"))
    )
    fit = train.groupBy("algorithm", "dataset").agg(
        F.regr_intercept("y", "x").alias("a"),
        F.regr_slope("y", "x").alias("b"),
        F.count("*").alias("rows"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
    )
    residual = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return fit.where(F.col("x_min") < F.col("x_max")).select(
        "algorithm",
        "dataset",
        "a",
        "b",
        F.col("rows").cast("bigint"),
        F.when(F.col("syy") > 0, F.lit(1.0) - residual / F.col("syy")).alias("r2"),
    )


def runtime_forecast(timings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Predicted seconds a + b / vcpus of every fitted (algorithm, dataset) on
    every cluster shape. The shape table is a short list of machine
    configurations, so pairing it with every model is a broadcast."""
    models = runtime_model(timings, shapes)
    return models.crossJoin(F.broadcast(cluster_vcpus(shapes))).select(
        "algorithm",
        "dataset",
        "label",
        "vcpus",
        (F.col("a") + F.col("b") / F.col("vcpus")).alias("predicted_seconds"),
    )
