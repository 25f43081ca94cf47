"""Bursts: times when an address is over the rate limit, wherever they start.

A fixed grid of windows splits a burst that crosses an edge.  Here every
span ``[s, s + span)`` with a whole second ``s`` counts.  An address's
requests are first counted per second.  Each second then enters the count
of the earliest span that holds it and leaves after the latest, so a
running total over those two points gives the count of every span.

A busy address is spread over tasks: its spans lie in buckets by their
first second, and a bucket also takes the seconds just past its end, which
its last spans reach.  A bucket never holds more than two points for each
of its seconds.  Bursts are then joined across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import to_ts
from botwatch.session import task_count


def _point(*values: Column) -> Column:
    """Requests that enter and leave the count at second ``s``."""
    return F.struct(*values).cast("struct<s:bigint,entered:bigint,gone:bigint,own:bigint,latest:bigint>")


def _merge(ranges: DataFrame, keys: list[str], own: Column) -> DataFrame:
    """Merge rows ``[s, e)`` that overlap or touch.  Within ``keys``, ``e`` grows with ``s``."""
    order = Window.partitionBy(*keys).orderBy("s")
    starts = F.coalesce(F.col("s") > F.lag("e").over(order), F.lit(True)).cast("int")
    return (ranges.withColumn("_new", starts).withColumn("_burst", F.sum("_new").over(order))
            .groupBy(*keys, "_burst")
            .agg(F.min_by("before", "s").alias("before"), F.max_by("after", "s").alias("after"),
                 F.min("s").alias("s"), F.max("e").alias("e"), F.max("peak").alias("peak"), own.alias("own"),
                 F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_burst"))


def rate_bursts(events: DataFrame, span_seconds: int = 10, limit: int = 20,
                bucket_seconds: int = 3600) -> DataFrame:
    """Merged spans with more than ``limit`` requests, for each exact address.

    Spans that overlap or touch are one burst.  Output: ``ip, burst_start,
    burst_end`` (times of its first and last request), ``requests,
    peak_requests`` (the most in any one span).
    """
    if bucket_seconds < span_seconds:
        raise ValueError("a bucket must be at least one span long")
    reach = span_seconds - 1
    t, n, nothing = F.col("t"), F.col("n"), F.lit(0)
    requests = events.where(F.col("event_type").isNotNull()).select("ip", F.col("event_seconds").alias("t"))
    tasks = task_count(requests)
    cells = requests.repartition(tasks, "ip", "t").groupBy("ip", "t").agg(F.count(F.lit(1)).alias("n"))
    home = F.floor(t / bucket_seconds)
    placed = cells.select("ip", "t", "n", home.alias("home"), F.explode(
        F.sequence(F.floor((t - reach) / bucket_seconds), home)).alias("bucket"))
    begin, end = F.col("bucket") * bucket_seconds, (F.col("bucket") + 1) * bucket_seconds
    own = F.when(F.col("home") == F.col("bucket"), n).otherwise(0)
    points = (placed.repartition(tasks, "ip", "bucket")
              .select("ip", "bucket", F.inline(F.array(
                  _point(F.greatest(t - reach, begin), n, nothing, own, t),
                  _point(t + 1, nothing, n, nothing, F.lit(None)))))
              .groupBy("ip", "bucket", "s")
              .agg(*(F.sum(c).alias(c) for c in ("entered", "gone", "own")), F.max("latest").alias("latest")))

    # All spans that start in [s, until) hold the same requests.
    bucket = Window.partitionBy("ip", "bucket")
    order = bucket.orderBy("s")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    next_gone = F.min(F.when(F.col("gone") > 0, F.col("s"))).over(order.rangeBetween(1, span_seconds))
    ranges = points.select(
        "ip", "bucket", "s", F.least(F.lead("s").over(order), end).alias("until"), (next_gone - 1).alias("first"),
        F.max("latest").over(so_far).alias("last"), F.sum("own").over(bucket).alias("own"),
        F.sum("entered").over(so_far).alias("entered"), F.sum("gone").over(so_far).alias("before"))
    peak = F.col("entered") - F.col("before")
    fast = (ranges.where((F.col("s") < end) & (peak > limit))
            .select("ip", "bucket", "s", (F.col("until") + reach).alias("e"), peak.alias("peak"), "first", "last",
                    "own", "before", (F.col("own") - F.col("entered")).alias("after")))
    # A burst has one part in each bucket it touches, so its requests are
    # those of the buckets without what lies before and after it.
    bursts = _merge(_merge(fast, ["ip", "bucket"], F.max("own")), ["ip"], F.sum("own"))
    return bursts.select("ip", to_ts("first").alias("burst_start"), to_ts("last").alias("burst_end"),
                         (F.col("own") - F.col("before") - F.col("after")).alias("requests"),
                         F.col("peak").alias("peak_requests"))
