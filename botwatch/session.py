"""Session settings and the shared work folder.

Jobs that write tables or keep streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  The folder is read
from the session; only a local session without one gets a fresh folder of
its own, so a cluster job never falls back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on: UTC event times, adaptive
# execution for skewed addresses, and Arrow for the pandas-backed
# stateful operator.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Whether Spark frees shuffled rows as soon as the query that needed them has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "botwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the library needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which
    is then registered as its checkpoint directory.  On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="botwatch-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def work_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that only this run of ``job`` reads; removed at the end."""
    folder = run_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path`` and read from there.

    What was shuffled to make them is freed at once.  Otherwise it stays on
    disk until the driver happens to collect its garbage.
    """
    spark = rows.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


@contextmanager
def bucketed(rows: DataFrame, path: str, column: str) -> Iterator[DataFrame]:
    """``rows``, written to ``path`` so that grouping or joining by ``column`` needs no shuffle of them.

    The session's catalog knows the table until the end; its files are left to the caller.
    """
    spark, name = rows.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        (rows.write.format("parquet").option("compression", "zstd").option("path", path)
         .bucketBy(buckets, column).saveAsTable(name))
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def task_count(rows: DataFrame, rows_each: int = 250_000) -> int:
    """How many tasks to deal ``rows`` out to, so that one holds about ``rows_each``.

    Counts the rows.  With this number given to ``repartition``, the memory of
    one task stays the same as tables grow, whatever the session's number of
    shuffle partitions.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_each))
