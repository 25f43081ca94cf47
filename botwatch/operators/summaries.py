"""Hourly traffic summaries that answer questions about any range of hours.

A summary holds the exact number of requests and two sketches: one of the
distinct addresses, one of the addresses with the most requests.  The
sketches of several hours merge, so an address seen in many of them counts
once, and no event is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to, to_ts

HOUR = 3600

# The number of addresses is off by 0.8% on average.
ADDRESS_BITS = 14
# An address's requests are off by less than a ten-thousandth of all
# requests, and exact while a range holds fewer addresses than this.
TRACKED = 65536

SUMMARY = ("requests bigint, addresses binary, busiest struct<sketch: binary, maxItemsTracked: int, "
           "itemDataType: string, itemDataTypeDDL: string>, hour bigint")


def hourly_summaries(events: DataFrame) -> DataFrame:
    """One summary for each UTC hour with events: ``requests, addresses, busiest, hour``."""
    busiest = F.expr(f"approx_top_k_accumulate(ip, {TRACKED}) FILTER (WHERE event_type IS NOT NULL)")
    return (events.groupBy(floor_to("event_seconds", HOUR).alias("hour"))
            .agg(F.count("event_type").alias("requests"),
                 F.hll_sketch_agg("ip", F.lit(ADDRESS_BITS)).alias("addresses"), busiest.alias("busiest"))
            .select("requests", "addresses", "busiest", "hour"))


def write_summaries(summaries: DataFrame, path: str) -> None:
    """Store each summary in a folder of its hour; other hours stay as they are."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def range_report(summaries: DataFrame, range_hours: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Traffic of the hours up to each stored one, from the summaries alone.

    Output: ``range_end, range_hours, requests, distinct_ips, top_ip,
    top_requests``; the last two are null when the range has no request.
    """
    ends = F.sequence(F.col("hour") + HOUR, F.col("hour") + F.col("range_hours") * HOUR, F.lit(HOUR))
    spread = (summaries.withColumn("range_hours", F.explode(F.array(*map(F.lit, range_hours))))
              .withColumn("range_end", F.explode(ends)))
    stored = summaries.select((F.col("hour") + HOUR).alias("range_end"))
    top = F.get(F.expr("approx_top_k_estimate(busiest, 1)"), F.lit(0))
    return (spread.join(stored, "range_end", "left_semi").groupBy("range_end", "range_hours")
            .agg(F.sum("requests").alias("requests"), F.hll_union_agg("addresses").alias("addresses"),
                 F.expr(f"approx_top_k_combine(busiest, {TRACKED})").alias("busiest"))
            .withColumn("top", top)
            .select(to_ts("range_end").alias("range_end"), "range_hours", "requests",
                    F.hll_sketch_estimate("addresses").alias("distinct_ips"), F.col("top.item").alias("top_ip"),
                    F.col("top.count").alias("top_requests")))
