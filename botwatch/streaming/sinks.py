"""Idempotent micro-batch sinks and readers of what they wrote."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default trigger: process what is available now, in as few batches as the
# source allows, then stop.  Live deployments pass a processing-time
# trigger instead.
AVAILABLE_NOW = {"availableNow": True}

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store.

    RocksDB keeps large state (many open windows per address) off the JVM
    heap.  Changelog checkpointing makes each micro-batch commit upload only
    the changed keys rather than a snapshot of the whole store.  The choice
    is recorded in each new checkpoint.
    """
    if not spark.conf.get(STATE_STORE, None) or spark.conf.get(STATE_STORE) == (
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    if spark.conf.get(CHANGELOG, None) is None or spark.conf.get(CHANGELOG) == "false":
        spark.conf.set(CHANGELOG, "true")


@contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str]):
    """Session settings for the queries started inside; the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``batch_id``, replacing any earlier attempt.

    Rows are stored partitioned by ``*partitions, batch_id``; dynamic
    partition overwrite replaces exactly the partitions this batch writes.
    A retried batch writes the same rows to the same partitions, so it
    cannot duplicate them.  An empty batch writes nothing.  Rows are
    rebalanced by the table partitions, which adaptive execution splits
    when one of them is large.  A task keeps the files of a few table
    partitions open at once, and sorts its rows only if there are more.
    """
    cols = [*partitions, "batch_id"]
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if partitions:
        out = out.hint("rebalance", *partitions)
    with query_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*cols).parquet(path))


def batch_sink(path: str, partitions: tuple[str, ...] = (),
               transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each batch with :func:`write_batch`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id, partitions)
    return sink


def start(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
          trigger: dict | None = None, name: str | None = None):
    """Start a ``foreachBatch`` query with a checkpoint; returns the handle."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(query) -> None:
    """Wait for a query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def read_sink(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read what a sink wrote, or None when it has written nothing yet.

    With a ``schema`` (including the ``batch_id`` partition column) a
    folder that exists but holds no committed file yet, as when a
    concurrent query has only just started writing, reads as empty.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None if schema is None else spark.createDataFrame([], schema)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def stream_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream what another query's sink writes, from the beginning."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(schema).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep each key's row from its latest micro-batch (update-mode sinks)."""
    latest = [F.max_by(c, "batch_id").alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*latest).select(df.columns)
