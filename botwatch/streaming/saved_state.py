"""What a stopped streaming detector still holds in its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources import files


def open_windows(spark: SparkSession, checkpoint: str, limit: int) -> DataFrame:
    """Windows counted but not closed when the detector last stopped.

    Read from the state store's latest committed version; the checkpoint
    isn't changed, so the detector can go on from it.  Windows without a
    request are left out.  Output: ``ip, window_start, requests,
    over_limit``.
    """
    if not files.matching(spark, f"{checkpoint}/commits/[0-9]*"):
        return spark.createDataFrame([], "ip string, window_start timestamp, requests bigint, over_limit boolean")
    state = spark.read.format("statestore").load(checkpoint)
    count = F.col(f"value.`{state.schema['value'].dataType.names[0]}`")
    key = state.schema["key"].dataType.names
    return (state.select(F.col(f"key.`{key[1]}`").alias("ip"), F.col(f"key.`{key[0]}`.start").alias("window_start"),
                         count.alias("requests"))
            .where(F.col("requests") > 0).withColumn("over_limit", F.col("requests") > limit))
