"""Ad clicks that can be charged for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to, to_ts
from botwatch.operators import bans, labels, windows
from botwatch.settings import BAN_SECONDS, CLICK, DetectionRule


def click_statement(events: DataFrame, rule: DetectionRule = DetectionRule(),
                    ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Clicks and valid clicks for each UTC hour and category (null is one of its own).

    A click is invalid from the start of a window that is over the limit to
    the end of the ban that follows, so the burst that gives a bot away
    isn't charged either.  Output: ``hour_start, category_id, clicks,
    valid_clicks``.
    """
    found = windows.detect_bots(events, rule).select("ip", F.col("window_start").alias("detection_time"))
    invalid = bans.ban_episodes(found, rule.window_seconds + ban_seconds)
    clicks = events.where(F.col("event_type") == CLICK)
    return (labels.flag_banned(clicks, invalid, "invalid")
            .groupBy(floor_to("event_seconds", 3600).alias("hour"), "category_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(~F.col("invalid")).alias("valid_clicks"))
            .select(to_ts("hour").alias("hour_start"), "category_id", "clicks", "valid_clicks"))
