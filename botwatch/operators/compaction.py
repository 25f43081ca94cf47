"""Merging the small files that micro-batches leave in the archive.

The live archiver adds a folder per event date and micro-batch.  A merge
copies the batches that no earlier merge took into few large files per
date, then lists them in a manifest.  The manifest row is what counts: a
merge that stopped before writing it left files that nobody reads, and its
batches are taken again by the next one.  Batches that arrive during a
merge stay as they are until then.  The archiver's own files are not
deleted; those listed in the manifest can be, by whoever owns the archive.
Run one merge at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from botwatch.operators.archive import ARCHIVE_COLUMNS, write_by_date
from botwatch.schemas import ARCHIVE_ROW

DATED_ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_ROW.fields) + ", event_date date"
MANIFEST = "merge string, folder string"


def _found(spark: SparkSession, pattern: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath() for status in files.globStatus(path) or ()]


def _batches(spark: SparkSession, archive: str) -> set[str]:
    """The archive's batch folders, relative to it."""
    return {f"{p.getParent().getName()}/{p.getName()}" for p in _found(spark, f"{archive}/event_date=*/batch_id=*")}


def _manifest(spark: SparkSession, merged: str) -> dict[str, str]:
    """The merge that took each batch folder; one short name per batch."""
    if not _found(spark, f"{merged}/manifest/*.parquet"):
        return {}
    return {r.folder: r.merge for r in spark.read.schema(MANIFEST).parquet(f"{merged}/manifest").collect()}


def _commit(spark: SparkSession, merged: str, merge: str, folders: list[str]) -> None:
    """List the merged folders, in one file, so that all of them count at once."""
    (spark.createDataFrame([(merge, folder) for folder in folders], MANIFEST).coalesce(1)
     .write.mode("append").parquet(f"{merged}/manifest"))


def _read(spark: SparkSession, archive: str, folders: list[str]) -> DataFrame:
    return (spark.read.schema(DATED_ROW + ", batch_id bigint").option("basePath", archive)
            .parquet(*(f"{archive}/{folder}" for folder in folders)).select(*ARCHIVE_COLUMNS, "event_date"))


def merge_batches(spark: SparkSession, archive: str, merged: str) -> int:
    """Merge the batches of ``archive`` not merged yet into ``merged``; returns how many there were."""
    folders = sorted(_batches(spark, archive) - _manifest(spark, merged).keys())
    if folders:
        merge = uuid.uuid4().hex
        write_by_date(_read(spark, archive, folders), f"{merged}/data/merge={merge}")
        _commit(spark, merged, merge, folders)
    return len(folders)


def read_archive(spark: SparkSession, archive: str, merged: str) -> DataFrame:
    """Every archived event once, with its ``event_date``: merged files, and the batches not merged yet."""
    done = _manifest(spark, merged)
    merges = [f"{merged}/data/merge={merge}" for merge in sorted(set(done.values()))]
    rows = (spark.read.schema(DATED_ROW + ", merge string").option("basePath", f"{merged}/data").parquet(*merges)
            .drop("merge") if merges else spark.createDataFrame([], DATED_ROW))
    left = sorted(_batches(spark, archive) - done.keys())
    return rows.unionByName(_read(spark, archive, left)) if left else rows
