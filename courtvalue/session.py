"""Spark session defaults and the shared working folder for jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing of small shuffle partitions and splitting of skewed join
# partitions) and no web UI.
#
# The reports project dozens of columns with exact-rounding expressions in
# one stage. Fused into a single whole-stage method, that code exceeds the
# 8000-byte limit above which the JVM never JIT-compiles a method, so it runs
# interpreted. Capping whole-stage methods at that size makes Spark compile
# such stages per operator instead, with expressions split into small,
# JIT-compiled methods (three times faster for the main dashboard).
SESSION_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Spark setting that removes an execution's shuffle files at its end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "courtvalue",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; pass
    ``shuffle_partitions`` sized so one shuffle partition stays well under
    executor memory at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In a
    local session without it, a fresh folder under the system temp
    directory is created and registered, so tests and one-machine runs work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="courtvalue-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path for one run of ``job`` that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of one job over one source: a rerun finds what earlier runs stored."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{digest}"


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result to the new folder ``path`` and read it from there.

    The shuffle files behind it are removed once it is written, so a job of many steps needs the disk of its
    largest step only. A lost executor can't take a finished step with it.
    """
    spark = rows.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
