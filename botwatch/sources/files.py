"""Listing and deleting files in whatever store the tables live in."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching(spark: SparkSession, pattern: str) -> list:
    """The paths that match a pattern, none if there are none."""
    path, files = _path(spark, pattern)
    return [status.getPath() for status in files.globStatus(path) or ()]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made in this run."""
    path, files = _path(spark, folder)
    files.delete(path, True)
