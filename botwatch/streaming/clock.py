"""Clock ticks as a stream.

A watermark only moves when rows arrive, so results that wait for it stay
open while a source is quiet.  Ticks merged into the source keep it moving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def wall_clock(spark: SparkSession) -> DataFrame:
    """One ``tick`` a second from the time the query starts."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("tick"))


def record_tick(spark: SparkSession, folder: str, moment=None) -> None:
    """Add a tick at ``moment`` (a timestamp column; by default now) to a folder of ticks."""
    moment = F.current_timestamp() if moment is None else moment
    spark.range(1).select(moment.alias("tick")).write.mode("append").parquet(folder)


def recorded_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The ticks of a folder, for scheduled runs and replays."""
    return spark.readStream.schema("tick timestamp").parquet(folder)
