"""Event-time helpers.

Events carry whole epoch seconds.  Windows are computed with integer
arithmetic on those seconds, which keeps range filters on the raw column
so Parquet scans can push them down, and turned into timestamps only for
output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(seconds: str | Column, step: int) -> Column:
    """Start of the epoch-aligned ``step``-second bucket holding ``seconds``."""
    s = col_of(seconds)
    return s - F.pmod(s, F.lit(step))


def to_ts(seconds: str | Column) -> Column:
    """Whole epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(col_of(seconds))


def micros(ts: str | Column) -> Column:
    """A timestamp as microseconds after the epoch."""
    return F.unix_micros(col_of(ts))


def plus_seconds(ts: str | Column, seconds: int) -> Column:
    """``ts`` shifted by a whole number of seconds."""
    return col_of(ts) + F.expr(f"INTERVAL {int(seconds)} SECONDS")


def utc_date(seconds: str | Column) -> Column:
    """The UTC calendar date of whole epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(seconds) / 86400).cast("int"))


def floor_ts(ts: str | Column, step_seconds: int) -> Column:
    """``ts`` truncated to a UTC-aligned ``step_seconds`` grid (minute, hour, day).

    Pure epoch arithmetic, so the buckets do not move with the session
    time zone.
    """
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_seconds * MICROS)))


def epoch_seconds(moment: str | datetime) -> int:
    """Epoch seconds of a UTC moment given as ISO text or a datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return int(moment.timestamp())


def ts_literal(moment: str | datetime) -> Column:
    """A UTC moment as a timestamp literal."""
    return F.timestamp_seconds(F.lit(epoch_seconds(moment)))
