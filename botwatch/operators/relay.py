"""Lines that a relay lost between the spool files and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Missing copies of one line are written in blocks of this many.
BLOCK = 10_000


def lost_lines(lines: DataFrame, topic: DataFrame) -> DataFrame:
    """Line texts with fewer messages than lines.

    Texts are compared byte for byte.  Lines and messages are counted
    together, so each distinct text is shuffled once, already totalled per
    task.  Output: ``value, lines, messages, missing, first_file``.
    """
    spooled = lines.select(F.col("value").cast("binary").alias("payload"), F.lit(1).alias("line"), "file_path")
    sent = topic.where(F.col("value").isNotNull()).select(
        F.col("value").alias("payload"), F.lit(0).alias("line"), F.lit(None).cast("string").alias("file_path"))
    counts = spooled.unionByName(sent).groupBy("payload").agg(
        F.sum("line").alias("lines"), F.sum(1 - F.col("line")).alias("messages"),
        F.min("file_path").alias("first_file"))
    return counts.where(F.col("lines") > F.col("messages")).select(
        F.col("payload").cast("string").alias("value"), "lines", "messages",
        (F.col("lines") - F.col("messages")).alias("missing"), "first_file")


def missing_messages(report: DataFrame) -> DataFrame:
    """One message, ``key`` (null) and ``value``, for each missing copy in ``report``."""
    last = F.col("missing") - 1
    blocks = report.select("value", "missing", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(BLOCK).cast("bigint")))
                           .alias("start"))
    size = F.least(F.lit(BLOCK), F.col("missing") - F.col("start")).cast("int")
    return blocks.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         F.explode(F.sequence(F.lit(1), size)).alias("copy")).drop("copy")
