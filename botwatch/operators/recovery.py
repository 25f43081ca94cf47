"""Clicks recovered from quarantined records whose producer made a known mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import to_ts
from botwatch.functions.wire import parse_wire


def repair(quarantined: DataFrame, text: str = "value_text") -> DataFrame:
    """Decode quarantined records after repair: adds the wire fields and ``event_time``.

    Bytes before the first ``{`` are dropped.  Numbers sent as text are read
    as numbers, and a ``unix_time`` past the valid range as milliseconds.
    ``accepted`` tells which records are sound now.
    """
    # One character for each byte, since what comes first may not be UTF-8.
    payload = F.col(text).cast("binary")
    start = F.locate("{", F.decode(payload, "ISO-8859-1"))
    body = F.when(start > 0, F.substring(payload, start, F.octet_length(payload))).cast("string")
    repaired = parse_wire(quarantined.drop("reason").withColumn("_body", body), "_body", repair=True).drop("_body")
    return repaired.withColumn("event_time", F.when(F.col("accepted"), to_ts("unix_time")))
