"""Visits: an address's events with no long pause between neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to, to_ts
from botwatch.settings import CLICK


def visits(events: DataFrame, pause_seconds: int = 600) -> DataFrame:
    """One row per address and visit.

    Neighbouring events of a visit are at most ``pause_seconds`` apart.
    All events of an address inside one epoch-aligned bucket of that length
    belong together, so events are totalled per address, bucket and
    category first.  Only these totals are put in order per address; how many
    an address has depends on the time it was active and on its categories,
    not on how busy it was.  Events without an address or a time are left out.
    Output: ``ip, visit_start, visit_end, events, requests, clicks, categories,
    entry_category, exit_category``.
    """
    t = F.col("event_seconds")
    cells = (events.where(F.col("ip").isNotNull() & t.isNotNull())
             .groupBy("ip", floor_to(t, pause_seconds).alias("bucket"), "category_id")
             .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("events"),
                  F.count("event_type").alias("requests"),
                  F.count_if(F.col("event_type") == CLICK).alias("clicks")))
    # All later steps share one task's memory, so a given number of tasks keeps small ones from being merged.
    cells = cells.repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ip")
    order = Window.partitionBy("ip").orderBy("first")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") - F.max("last").over(before) > pause_seconds, F.lit(True))
    visit = F.max(F.when(F.col("starts"), F.col("first"))).over(order)

    def edge(pick, moment: str):
        return pick(F.when(F.col("category_id").isNotNull(), F.struct(moment, "category_id")))["category_id"]

    found = (cells.withColumn("starts", starts).withColumn("visit", visit).groupBy("ip", "visit", "category_id")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                  *(F.sum(c).alias(c) for c in ("events", "requests", "clicks")))
             .groupBy("ip", "visit")
             .agg(F.min("first").alias("start"), F.max("last").alias("end"),
                  *(F.sum(c).cast("bigint").alias(c) for c in ("events", "requests", "clicks")),
                  F.count("category_id").alias("categories"),
                  edge(F.min, "first").alias("entry_category"), edge(F.max, "last").alias("exit_category")))
    return found.select("ip", to_ts("start").alias("visit_start"), to_ts("end").alias("visit_end"), "events",
                        "requests", "clicks", "categories", "entry_category", "exit_category")
