"""The permanent event archive: rows, reports over stored labels, layout.

Archive rows are ``id, type, ip, is_bot, time, category_id`` with ``time``
in whole epoch seconds.  The archive is written partitioned by event date,
so reports over a period read only its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import utc_date
from botwatch.functions.wire import wire_json
from botwatch.schemas import ARCHIVE_ROW

ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_ROW.fields]

# ASCII letters, upper and lower case, for case folding that leaves every
# other character alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def archive_rows(clicks: DataFrame, id_col: str = "id", flag_col: str = "is_bot") -> DataFrame:
    """Decoded, labelled clicks in the archive's column names and types."""
    return clicks.select(
        F.col(id_col).alias("id"), F.col("event_type").alias("type"), "ip",
        F.coalesce(F.col(flag_col), F.lit(False)).alias("is_bot"),
        F.unix_seconds("event_time").alias("time"), F.col("category_id").cast("int"))


def with_event_date(archive: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``time`` (null when ``time`` is)."""
    return archive.withColumn("event_date", utc_date("time"))


def write_by_date(archive: DataFrame, path: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write archive rows partitioned by ``event_date``.

    Dynamic partition overwrite replaces only the dates present in this
    write, so rewriting a day (or retrying a batch) never appends twice.
    Rows are rebalanced by date before the write: each task writes few
    files, and adaptive execution splits a large day over several tasks
    instead of sending it to one.
    """
    parts = ["event_date", *extra_partitions]
    (archive.hint("rebalance", *parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def bot_events(archive: DataFrame) -> DataFrame:
    """Archive rows stored as bot traffic (``is_bot`` true), unchanged."""
    return archive.where(F.col("is_bot") == F.lit(True))


def bot_report_by_ip(archive: DataFrame) -> DataFrame:
    """Stored bot traffic per address: ``ip, flagged, rows, flagged_share,
    first_flagged, last_flagged``."""
    flagged = F.col("is_bot") == F.lit(True)
    per_ip = archive.groupBy("ip").agg(
        F.count_if(flagged).alias("flagged"), F.count(F.lit(1)).alias("rows"),
        F.min(F.when(flagged, F.col("time"))).alias("first_flagged"),
        F.max(F.when(flagged, F.col("time"))).alias("last_flagged"))
    return per_ip.where(F.col("flagged") > 0).select(
        "ip", "flagged", "rows", (F.col("flagged") / F.col("rows")).alias("flagged_share"),
        "first_flagged", "last_flagged")


def canonical_ip(ip) -> F.Column:
    """Address with surrounding white space removed and ASCII letters lower-cased."""
    trimmed = F.regexp_replace(ip, r"^\s+|\s+$", "")
    return F.translate(trimmed, ASCII_UPPER, ASCII_LOWER)


def ip_variants(archive: DataFrame) -> DataFrame:
    """Addresses written in several spellings that differ only in case or blanks.

    Rows are totalled per exact spelling first, then per canonical form.
    Output: ``canonical_ip, spellings, rows, bot_rows``.
    """
    per_spelling = (archive.where(F.col("ip").isNotNull()).groupBy("ip")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("is_bot") == F.lit(True)).alias("bot_rows")))
    per_form = per_spelling.groupBy(canonical_ip(F.col("ip")).alias("canonical_ip")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows"),
        F.sum("bot_rows").cast("bigint").alias("bot_rows"))
    return per_form.where(F.col("spellings") >= 2)


def wire_records(archive: DataFrame, keep_nulls: bool = True) -> DataFrame:
    """Archive rows with an address and a time as wire JSON text, column ``value``."""
    rows = archive.where(F.col("ip").isNotNull() & F.col("time").isNotNull())
    return rows.select(wire_json(F.col("time"), F.col("category_id"), F.col("ip"),
                                 F.col("type"), keep_nulls).alias("value"))


def topic_messages(archive: DataFrame) -> DataFrame:
    """Archive rows as bus messages: ``key`` (null) and ``value`` (UTF-8 wire JSON)."""
    return wire_records(archive, keep_nulls=True).select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
