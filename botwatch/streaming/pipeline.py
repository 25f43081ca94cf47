"""Ingest and archive pipelines on a record stream.

``start_click_table`` lands decoded clicks in a date-partitioned table and
rejects in a quarantine.  ``start_archiver`` labels every decoded event
against the ban list and appends it to the permanent archive.  Both
persist each micro-batch once and write both outputs from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.ids import position_id
from botwatch.functions.timecols import utc_date
from botwatch.operators import bans, labels
from botwatch.operators.archive import archive_rows, with_event_date
from botwatch.streaming import sinks


DECODED_FIELDS = ["accepted", "reject_reason", "unix_time", "event_time", "category_id", "ip",
                  "event_type"]


def _slim(batch: DataFrame, position: tuple[str, ...], reject_text: str) -> DataFrame:
    """The columns a sink uses, with the payload text kept only for rejects.

    The batch is cached once and read for both outputs; the payload is the
    widest column and only rejected records need it.
    """
    text = F.when(~F.col("accepted"), F.col(reject_text)).alias(reject_text)
    return batch.select(*position, text, *DECODED_FIELDS)


def _split(batch: DataFrame, position: tuple[str, ...], quarantine: str | None, batch_id: int,
           reject_text: str) -> DataFrame:
    """Write the batch's rejects (if wanted) and return its accepted rows."""
    if quarantine:
        rejects = batch.where(~F.col("accepted")).select(
            *position, F.col(reject_text).alias("value_text"), F.col("reject_reason").alias("reason"))
        sinks.write_batch(rejects, quarantine, batch_id)
    return batch.where("accepted")


def start_landing(decoded: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Write a decoded stream once, so that several queries can read it without decoding again.

    Spark's own file sink lists the files of each finished micro-batch, and
    :func:`landed` reads by that list, so a retried batch isn't read twice.
    Only rejected records keep their text.
    """
    text = F.when(~F.col("accepted"), F.col("value_text"))
    return (decoded.withColumn("value_text", text).writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or sinks.AVAILABLE_NOW)).start())


def landed(decoded: DataFrame, table: str) -> DataFrame:
    """Stream what :func:`start_landing` wrote of ``decoded``."""
    return sinks.stream_sink(decoded.sparkSession, table, decoded.schema)


def start_click_table(decoded: DataFrame, table: str, quarantine: str, checkpoint: str,
                      position: tuple[str, ...] = ("partition", "offset"),
                      reject_text: str = "value_text", trigger: dict | None = None,
                      prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Land decoded records: clicks partitioned by ``event_date``, rejects aside.

    ``prepare`` decodes each micro-batch, for sources that can't be decoded as a stream.

    Output rows: ``*position, event_time, category_id, ip, event_type,
    event_date``.  Late records are kept (no watermark).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = _slim(prepare(batch) if prepare else batch, position, reject_text).persist()
        try:
            clicks = _split(batch, position, quarantine, batch_id, reject_text).select(
                *position, "event_time", "category_id", "ip", "event_type",
                utc_date(F.unix_seconds("event_time")).alias("event_date"))
            sinks.write_batch(clicks, table, batch_id, ("event_date",))
        finally:
            batch.unpersist()
    return sinks.start(decoded, sink, checkpoint, "append", trigger)


def event_spans(events: DataFrame) -> list[tuple[int, int]]:
    """First and last event second of each run of consecutive UTC days that has events."""
    days = (events.where(F.col("event_seconds").isNotNull()).groupBy(F.floor(F.col("event_seconds") / 86400).alias("day"))
            .agg(F.min("event_seconds").alias("lo"), F.max("event_seconds").alias("hi")).orderBy("day").collect())
    spans: list[tuple[int, int]] = []
    for place, row in enumerate(days):
        if place and row.day == days[place - 1].day + 1:
            spans[-1] = (spans[-1][0], row.hi)
        else:
            spans.append((row.lo, row.hi))
    return spans


def history_labeller(ban_rows: Callable[[SparkSession, int, int], DataFrame],
                     ban_seconds: int = 600):
    """Label events true when a ban covered their time (point in time).

    ``ban_rows(spark, since, until)`` returns the current ``ip,
    detection_time`` rows, at least those in ``(since, until]`` (epoch
    seconds); it is called inside every micro-batch so the batch sees the
    bans committed up to then.  It is asked only for detections that can
    cover the batch's events, day by day, so one event with an old or far
    time doesn't make the batch reread everything in between.
    """
    def label(events: DataFrame) -> DataFrame:
        spans = event_spans(events)
        if not spans:
            return events.withColumn("is_bot", F.lit(False))
        rows = None
        for lo, hi in spans:
            part = bans.detections_of(ban_rows(events.sparkSession, lo - ban_seconds, hi))
            part = part.where((F.col("detection_time") > F.timestamp_seconds(F.lit(lo - ban_seconds)))
                              & (F.col("detection_time") <= F.timestamp_seconds(F.lit(hi))))
            rows = part if rows is None else rows.unionByName(part)
        episodes = bans.ban_episodes(rows, ban_seconds)
        return labels.flag_banned(events, episodes, "is_bot")
    return label


def snapshot_labeller(ban_rows: Callable[[SparkSession, int, int], DataFrame],
                      ban_seconds: int = 600):
    """Label events true when their address is banned at the batch's median event time.

    This is how a live archive labels: against the ban list as it stands
    when the batch is processed.  Events with a wrong time, far ahead or
    far back, don't move the median while they are fewer than the rest.
    """
    def label(events: DataFrame) -> DataFrame:
        moment = events.agg(F.percentile_approx("event_seconds", 0.5).alias("t")).collect()[0]["t"]
        if moment is None:
            return events.withColumn("is_bot", F.lit(False))
        as_of = F.timestamp_seconds(F.lit(moment))
        rows = ban_rows(events.sparkSession, moment - ban_seconds, moment)
        listed = bans.banned_ips(bans.detections_of(rows), as_of, ban_seconds)
        listed = listed.select(F.col("ip").alias("_ban_ip"))
        joined = events.join(listed, events["ip"] == listed["_ban_ip"], "left")
        return joined.withColumn("is_bot", F.col("_ban_ip").isNotNull()).drop("_ban_ip")
    return label


def start_archiver(decoded: DataFrame, labeller, archive: str, checkpoint: str,
                   quarantine: str | None = None, position: tuple[str, ...] = ("topic", "partition", "offset"),
                   reject_text: str = "value_text", trigger: dict | None = None):
    """Archive every accepted event with a stable id and a bot label.

    The id is derived from the record's source position, so a retried
    micro-batch rewrites the same rows, and the batch's partitions are
    overwritten rather than appended.  The archive is partitioned by
    event date.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = _slim(batch, position, reject_text).persist()
        try:
            keep = [c for c in position if c != "topic"]
            events = _split(batch, tuple(keep), quarantine, batch_id, reject_text).select(
                position_id(*[F.col(c) for c in position]).alias("id"), "event_time",
                "event_type", "ip", "category_id", F.col("unix_time").alias("event_seconds"))
            rows = archive_rows(labeller(events))
            sinks.write_batch(with_event_date(rows), archive, batch_id, ("event_date",))
        finally:
            batch.unpersist()
    return sinks.start(decoded, sink, checkpoint, "append", trigger)
