"""Parquet tables of the click-stream store, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    The declared schema keeps the read free of inference and lets the
    Parquet scan prune columns and push filters down.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def click_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_topic")


def spool_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spool_lines")


def relayed_spool_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "relayed_spool_lines")


def click_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_archive")


def detection_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detection_log")


def ban_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ban_store")


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a file stream.

    New Parquet files matching the table's file name are picked up once
    each; the declared schema is required for a stream.
    """
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of ``folder`` (a table of type ``name``) once."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
