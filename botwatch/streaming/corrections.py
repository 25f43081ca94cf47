"""Corrections of bot labels that the live archive stored too early.

Archived events and detections are read as two streams, and neither has to
keep pace with the other.  A ban reaches from its detection into the next
ten minutes, so each address's detections are first reduced to what they
ban in each ten-minute slot: the slot's start up to ``until``, and ``since``
up to its end.  An event then meets one such row at most, however many
detections ban it, and gets its label once, when the watermark of both
streams has passed its slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import plus_seconds, to_ts
from botwatch.operators.archive import ARCHIVE_COLUMNS
from botwatch.settings import BAN_SECONDS, MAX_UNIX_TIME, MIN_UNIX_TIME
from botwatch.streaming import sinks

# One state store for each partition of the join instead of four, and no disk
# space set aside for each before it holds anything.
JOIN_STATE = {"spark.sql.streaming.join.stateFormatVersion": "3",
              "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}

CORRECTION = "id string, ip string, time bigint, stored_is_bot boolean, is_bot boolean, batch_id bigint"

# Stands where a tick needs an address.  With none, Spark would drop the tick
# before the watermark sees it.
CLOCK = "\x00clock"


def banned_slots(detections: DataFrame, ticks: DataFrame, ban_seconds: int = BAN_SECONDS,
                 lateness_seconds: int = 600) -> DataFrame:
    """What each address's detections ban in each slot: ``slot, banned_ip, since, until``."""
    d = F.col("detection_time")
    reached = F.inline(F.array(F.struct(d.alias("at"), F.lit(True).alias("own")),
                               F.struct(plus_seconds(d, ban_seconds).alias("at"), F.lit(False).alias("own"))))
    clock = ticks.select(F.lit(CLOCK).alias("ip"), F.col("tick").alias("at"), F.lit(None).cast("boolean").alias("own"))
    rows = detections.select("ip", reached).unionByName(clock)
    # The second row of a detection runs ahead of it by the length of a ban.
    return (rows.withWatermark("at", f"{lateness_seconds + ban_seconds} seconds")
            .groupBy(F.window("at", f"{ban_seconds} seconds").alias("slot"), F.col("ip").alias("banned_ip"))
            .agg(F.min(F.when(F.col("own"), F.unix_micros("at"))).alias("since"),
                 F.max(F.when(~F.col("own"), F.unix_micros("at"))).alias("until")))


def label_corrections(archive: DataFrame, detections: DataFrame, ticks: DataFrame,
                      ban_seconds: int = BAN_SECONDS, lateness_seconds: int = 600) -> DataFrame:
    """Archived events whose stored label is missing or wrong, each once, with the right label.

    An event without an address or a usable time can't be banned and is
    judged at once.  Output: ``id, ip, time, stored_is_bot, is_bot``.
    """
    rows = archive.select("id", "ip", "time", F.col("is_bot").alias("stored_is_bot"))
    placed = F.coalesce(F.col("ip").isNotNull() & F.col("time").between(MIN_UNIX_TIME, MAX_UNIX_TIME), F.lit(False))
    # A tick counts as an event with the right label, so it never comes out.
    clock = ticks.select(F.lit(None).cast("string").alias("id"), F.lit(CLOCK).alias("ip"),
                         F.lit(None).cast("bigint").alias("time"), F.lit(False).alias("stored_is_bot"),
                         F.col("tick").alias("at"))
    events = (rows.where(placed).withColumn("at", to_ts("time")).unionByName(clock)
              .withWatermark("at", f"{lateness_seconds} seconds")
              .select(*rows.columns, F.window("at", f"{ban_seconds} seconds").alias("slot"), F.unix_micros("at").alias("at")))
    slots = banned_slots(detections, ticks, ban_seconds, lateness_seconds)
    banned = (F.col("at") >= F.col("since")) | (F.col("at") < F.col("until"))
    labelled = (events.join(slots, (events["slot"] == slots["slot"]) & (F.col("ip") == F.col("banned_ip")), "left")
                .select(*rows.columns, F.coalesce(banned, F.lit(False)).alias("is_bot")))
    never = rows.where(~placed).withColumn("is_bot", F.lit(False))
    return labelled.unionByName(never).where(~F.col("stored_is_bot").eqNullSafe(F.col("is_bot")))


def start_corrections(archive: DataFrame, detections: DataFrame, ticks: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None):
    """Write :func:`label_corrections` to ``table``; returns the query."""
    spark = archive.sparkSession
    sinks.use_rocksdb_state(spark)
    found = label_corrections(archive, detections, ticks)
    with sinks.query_settings(spark, JOIN_STATE):
        return sinks.start(found, sinks.batch_sink(table), checkpoint, "append", trigger)


def corrected(archive: DataFrame, corrections: DataFrame) -> DataFrame:
    """The archive with its corrections applied; the other rows are unchanged."""
    fixes = corrections.select("id", F.col("is_bot").alias("_right"))
    right = F.coalesce(F.col("_right"), F.col("is_bot")).alias("is_bot")
    return archive.join(fixes, "id", "left").select(*(right if c == "is_bot" else c for c in ARCHIVE_COLUMNS))
