"""Where jobs keep intermediate and published tables, and the few file-system
operations that Spark's DataFrame writer does not offer (existence checks and
listings).

Intermediate state lives under the session's checkpoint folder, which on a
cluster must be shared by all executors (HDFS, object store). It is read from
`spark.checkpoint.dir`; only a local-mode session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir`.

    A cluster session without the setting is an error, because a machine-local
    folder would not survive the loss of an executor. A local session without
    it gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of DataFrames that nothing refers to any
    more, and their checkpoints if it is set to clean these.

    Spark does so when the JVM of the driver collects garbage. One with memory to
    spare may do that too rarely for a long loop, which then fills the disks."""
    spark.sparkContext._jvm.System.gc()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a DataFrame write to `path` finished: its commit marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
