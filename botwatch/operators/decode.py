"""Decoding bus records and spool lines into typed click events.

Every source row is kept in exactly one of two outputs: accepted click
events, or rejects with their source position, text and a reason.  Both
come from one parse, so a pipeline can persist the decoded frame once and
write both sides from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import to_ts
from botwatch.functions.wire import parse_wire, strip_one_cr

# Columns of a decoded click event, after its source position columns.
CLICK_COLUMNS = ["event_time", "category_id", "ip", "event_type"]


def payload_text(topic: DataFrame) -> DataFrame:
    """Each bus record's payload as UTF-8 text, keeping its position.

    The envelope (key, topic, timestamp type) is dropped; ``value_text`` is
    null for a null value and empty for an empty one.
    """
    return topic.select("partition", "offset", F.col("value").cast("string").alias("value_text"))


def decode_topic(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every bus record; adds the wire fields and the event time.

    Output: ``partition, offset, *keep, value_text, accepted, reject_reason,
    unix_time, event_time, category_id, ip, event_type``.
    """
    text = topic.select("partition", "offset", *keep, F.col("value").cast("string").alias("value_text"))
    return _with_event_time(parse_wire(text, "value_text"))


def decode_spool(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse spool lines after dropping one trailing carriage return.

    The stored ``value`` is kept unchanged for the reject side.
    """
    text = lines.select("file_path", "line_no", *keep, "value",
                        strip_one_cr(F.col("value")).alias("value_text"))
    return _with_event_time(parse_wire(text, "value_text"))


def _with_event_time(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_time", F.when(F.col("accepted"), to_ts("unix_time")))


def accepted_clicks(decoded: DataFrame, position: tuple[str, ...]) -> DataFrame:
    """Accepted records as click events, led by their position columns."""
    return decoded.where("accepted").select(*position, *CLICK_COLUMNS)


def topic_clicks(topic: DataFrame) -> DataFrame:
    """Decode the bus: ``partition, offset, event_time, category_id, ip, event_type``."""
    return accepted_clicks(decode_topic(topic), ("partition", "offset"))


def topic_rejects(topic: DataFrame) -> DataFrame:
    """Bus records that are not clicks: ``partition, offset, value_text, reason``."""
    return (decode_topic(topic).where(~F.col("accepted"))
            .select("partition", "offset", "value_text", F.col("reject_reason").alias("reason")))


def spool_clicks(lines: DataFrame) -> DataFrame:
    """Decode spool lines: ``file_path, line_no, event_time, category_id, ip, event_type``."""
    return accepted_clicks(decode_spool(lines), ("file_path", "line_no"))


def spool_rejects(lines: DataFrame) -> DataFrame:
    """Spool lines that are not clicks, exactly as stored: ``file_path, line_no, value``."""
    return decode_spool(lines).where(~F.col("accepted")).select("file_path", "line_no", "value")


def events_from_clicks(clicks: DataFrame) -> DataFrame:
    """Decoded clicks in the library's event shape.

    Events are ``ip, event_seconds, category_id, event_type``: the address,
    whole epoch seconds, the category and the type, as every window,
    ban and activity operator expects them.
    """
    return clicks.select("ip", F.unix_seconds("event_time").alias("event_seconds"),
                         "category_id", "event_type")


def events_from_archive(archive: DataFrame) -> DataFrame:
    """Archive rows with an address and a time, in the event shape.

    ``time`` is renamed rather than converted, so range filters applied to
    ``event_seconds`` later reach the Parquet scan.
    """
    return (archive.where(F.col("ip").isNotNull() & F.col("time").isNotNull())
            .select("ip", F.col("time").alias("event_seconds"), "category_id",
                    F.col("type").alias("event_type")))
