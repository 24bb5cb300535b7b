"""Jobs over experiment records: run-log files written by ranking jobs and
the experiment tracker's run table, turned into scaling reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


from linkrank.operators import runs as r
from linkrank.sources import runs_text
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table


def run_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log_lines").select("file", "line_no", "value")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed run records of every log line that is one."""
    return runs_text.read_runs(run_log_lines(spark, data_dir))


def bad_run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that are not run records."""
    return runs_text.bad_run_lines(run_log_lines(spark, data_dir))


def merged_runs(spark: SparkSession, data_dir: str, experiments: Sequence[str] = r.EXPERIMENTS) -> DataFrame:
    """Records of the experiments' log files in a fixed batch order."""
    return r.tag_experiment_batches(read_runs(spark, data_dir), experiments)


def scalability_table(spark: SparkSession, data_dir: str, labels: Sequence[str] = r.OVERALL_LABELS) -> DataFrame:
    """Last seconds per algorithm and cluster label over all experiments."""
    return r.scalability_table(merged_runs(spark, data_dir), labels)


def experiment_report(spark: SparkSession, data_dir: str, experiment: str, labels: Sequence[str]) -> DataFrame:
    """Scaling table of one experiment's log files: its records form one run
    table, and the last record per algorithm and label wins."""
    runs = merged_runs(spark, data_dir, [experiment])
    return r.scalability_table(runs, labels)


def weak_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_report(spark, data_dir, "weak", r.WEAK_LABELS)


def strong_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_report(spark, data_dir, "strong", r.STRONG_LABELS)


def vertical_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_report(spark, data_dir, "vertical", r.VERTICAL_LABELS)


def successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    timings = read_table(spark, data_dir, "timings")
    return r.successful(timings).select("algorithm", "seconds", "dataset", "workers")


def write_runs_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Successful tracker runs as tuple-form lines in one new file."""
    return runs_text.write_runs_text(successful_runs(spark, data_dir), output or work_path(spark, "runs-text"))


def write_runs_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Successful tracker runs as headerless CSV lines, replacing earlier output."""
    return runs_text.write_runs_csv(successful_runs(spark, data_dir), output or work_path(spark, "runs-csv"))


def _timings(spark, data_dir):
    return read_table(spark, data_dir, "timings")


def _shapes(spark, data_dir):
    return read_table(spark, data_dir, "cluster_shapes")


def runs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.runs_summary(_timings(spark, data_dir))


def latest_run_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.latest_run_per_config(_timings(spark, data_dir))


def speedup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.speedup_table(_timings(spark, data_dir))


def scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.scaling_efficiency(_timings(spark, data_dir), _shapes(spark, data_dir))


def failed_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.failed_run_report(_timings(spark, data_dir))


def runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.runtime_model(_timings(spark, data_dir), _shapes(spark, data_dir))


def runtime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.runtime_forecast(_timings(spark, data_dir), _shapes(spark, data_dir))


