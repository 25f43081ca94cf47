"""Live panels on the click stream: running counts, click rates,
transitions and distinct addresses per window.

All run in update mode, so every changed window is rewritten each
micro-batch; readers keep each window's row from its latest batch.  Panels
are stored by hour, so a reader of the live windows opens only their files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.functions.timecols import epoch_seconds
from botwatch.settings import CLICK, VIEW
from botwatch.streaming import sinks

# The whole hours since 1970 of a row's window, which a panel is stored by.
HOUR = "panel_hour"


def _window(size: int, slide: int | None = None):
    return F.window("event_time", f"{size} seconds", f"{slide or size} seconds")


def _watermarked(clicks: DataFrame, lateness_seconds: int) -> DataFrame:
    return clicks.withWatermark("event_time", f"{lateness_seconds} seconds")


def request_counts(clicks: DataFrame, window_seconds: int = 10,
                   lateness_seconds: int = 600) -> DataFrame:
    """Running requests per address and window: ``ip, window_start, window_end, events_count``."""
    return (_watermarked(clicks, lateness_seconds)
            .groupBy(_window(window_seconds).alias("w"), "ip")
            .agg(F.count("event_type").alias("events_count"))
            .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events_count"))


def click_rates(clicks: DataFrame, window_seconds: int = 600, slide_seconds: int = 60,
                lateness_seconds: int = 600) -> DataFrame:
    """Requests, clicks and views per address in sliding windows."""
    minutes = window_seconds / 60
    requests = _watermarked(clicks, lateness_seconds).where(F.col("event_type").isNotNull())
    return (requests.groupBy(_window(window_seconds, slide_seconds).alias("w"), "ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("event_type") == CLICK).alias("clicks"),
                 F.count_if(F.col("event_type") == VIEW).alias("views"))
            .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "clicks", "views",
                    (F.col("clicks") / F.lit(minutes)).alias("clicks_per_minute"),
                    (F.col("clicks") / F.col("requests")).alias("click_share")))


def category_cells(clicks: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Running event counts per address, second and category on a click stream.

    Output: ``ip, event_seconds, category_id, n``.  Streams cannot order
    rows with ``lag``, so the stream keeps only these counts, one state row
    per address, second and category however many events arrive, and
    :func:`botwatch.operators.activity.windowed_transitions` turns the
    latest counts into per-window transitions when the panel is read.
    """
    with_cat = _watermarked(clicks, lateness_seconds).where(F.col("category_id").isNotNull())
    return (with_cat.groupBy("ip", "event_time", "category_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("ip", F.unix_seconds("event_time").alias("event_seconds"), "category_id", "n"))


def distinct_ips(clicks: DataFrame, window_seconds: int = 60, lateness_seconds: int = 600,
                 rsd: float = 0.01) -> DataFrame:
    """Records, requests and approximate distinct addresses per window."""
    return (_watermarked(clicks, lateness_seconds)
            .groupBy(_window(window_seconds).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"), F.count("event_type").alias("requests"),
                 F.approx_count_distinct("ip", rsd).alias("distinct_ips"))
            .select(F.col("w.start").alias("window_start"), "records", "requests", "distinct_ips"))


def start_panel(panel: DataFrame, path: str, checkpoint: str, moment: str, trigger: dict | None = None):
    """Keep ``panel`` up to date at ``path``; ``moment`` is the SQL of the time that places a row in an hour.

    It must depend on the row's key only, so that all versions of a row lie
    in one hour.
    """
    hour = F.floor(F.unix_seconds(F.expr(moment)) / 3600)
    sink = sinks.batch_sink(path, (HOUR,), lambda batch: batch.withColumn(HOUR, hour))
    return sinks.start(panel, sink, checkpoint, "update", trigger)


def read_panel(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
               since: str | datetime | None = None) -> DataFrame:
    """Each key's latest row, of all hours or of those from the hour of ``since`` on.

    ``schema`` is the panel's own.  Only files of the hours asked for are read.
    """
    stored = T.StructType([*schema.fields, T.StructField(HOUR, T.LongType()), T.StructField("batch_id", T.LongType())])
    written = sinks.read_sink(spark, path, stored)
    if since is not None:
        written = written.where(F.col(HOUR) >= epoch_seconds(since) // 3600)
    return sinks.latest_per_key(written.drop(HOUR), keys).drop("batch_id")
