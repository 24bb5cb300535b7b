"""Run records: one line per ranking run, written by the ranking jobs and read
back for scaling reports.

Formats:
- tuple, four fields: `(algorithm,seconds,dataset,workers)`
- tuple, three fields: `(algorithm,seconds,dataset)`
- CSV, three fields: `algorithm,seconds,dataset`

A line is a record when, after trailing ASCII white space is removed and every
parenthesis deleted, it splits at commas into three or four fields whose second
is a decimal number (E-notation allowed). Everything else (blank lines, stack
traces, missing or non-numeric seconds) is not a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import java_double_string, rstrip_ascii, strict_double

RUN_COLUMNS = ("algorithm", "seconds", "dataset", "workers")


def parse_run_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line with `is_record` and the parsed record fields (null when the
    line is not a record). Other input columns are kept."""
    fields = F.split(F.translate(rstrip_ascii(F.col(value_col)), "()", ""), ",", -1)
    n = F.size(fields)
    seconds = strict_double(F.get(fields, 1))
    is_record = n.isin(3, 4) & seconds.isNotNull()
    return lines.select(
        "*",
        is_record.alias("is_record"),
        F.when(is_record, F.get(fields, 0)).alias("algorithm"),
        F.when(is_record, seconds).alias("seconds"),
        F.when(is_record, F.get(fields, 2)).alias("dataset"),
        F.when(is_record & (n == 4), F.get(fields, 3)).alias("workers"),
    )


def read_runs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed run records, one per record line, with the input's other columns
    (file and line number) kept for 'last record wins' rules."""
    context = [c for c in lines.columns if c != value_col]
    return parse_run_lines(lines, value_col).where("is_record").select(*context, *RUN_COLUMNS)


def bad_run_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that are not run records, unchanged. Together with
    `read_runs` every input line appears exactly once."""
    return parse_run_lines(lines, value_col).where(~F.col("is_record")).select(*lines.columns)


def read_run_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of run-record files, at any depth below `paths`, as (`file`,
    `line_no`, `value`), numbered from 1. Each small log file is read whole, which keeps line numbers without
    a shuffle; graph files, which can be large, are never read this way."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.regexp_replace(F.col("value"), "\n$", "").alias("text"),
    )
    return text.select(
        "file", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "value")
    ).select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def _field(col: str) -> F.Column:
    """A field as written: a missing value leaves its place empty, so the
    fields after it keep their positions."""
    value = java_double_string(F.col(col)) if col == "seconds" else F.col(col)
    return F.coalesce(value, F.lit(""))


def run_line(runs: DataFrame) -> DataFrame:
    """Tuple-form lines: four fields, or three when `workers` is null. Seconds
    are written as the shortest decimal that reads back to the same double."""
    body = F.concat_ws(",", _field("algorithm"), _field("seconds"), _field("dataset"), F.col("workers"))
    return runs.select(F.concat(F.lit("("), body, F.lit(")")).alias("value"))


def write_runs_text(runs: DataFrame, path: str) -> DataFrame:
    """Write tuple-form lines into a single text file under `path`; fails if
    `path` already exists. Returns the written lines as read back."""
    run_line(runs).repartition(1).write.mode("errorifexists").text(path)
    return runs.sparkSession.read.text(path)


def write_runs_csv(runs: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write headerless `algorithm,seconds,dataset` lines, without quoting or
    workers, replacing earlier output by default. Returns the lines as read
    back."""
    line = F.concat_ws(",", _field("algorithm"), _field("seconds"), _field("dataset"))
    runs.select(line.alias("value")).repartition(1).write.mode(mode).text(path)
    return runs.sparkSession.read.text(path)
