"""End to end on simulated traffic: calm traffic bans nobody, a burst bans every bot.

Both profiles have 1,000 users sending one request a second and 20 bots,
over seconds 0 to 299 after T0.  Users have addresses in 2001:db8:a::/48, bots in
2001:db8:b::/48.  In the calm profile a bot sends one request every other
second; in the burst profile three every second.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botwatch.operators import bans, labels, windows
from botwatch.settings import DetectionRule

from helpers import T0, seconds


def address(group: str, n):
    """An IPv6 documentation address: the group, then the number."""
    return F.concat(F.lit(f"2001:db8:{group}::"), F.lower(F.hex(n)))


def traffic(spark, bot_pace: str):
    ids = spark.range(300_000)
    user, t = F.col("id") % 1000, (F.col("id") / 1000).cast("long")
    users = ids.select(address("a", user).alias("ip"), (t + T0).alias("event_seconds"),
                       (1000 + (user * 7 + t) % 10).cast("int").alias("category_id"),
                       F.when((user + t) % 4 == 0, "click").otherwise("view").alias("event_type"))
    if bot_pace == "calm":
        rows, bot, bt = 20 * 150, F.col("id") % 20, (F.col("id") / 20).cast("long") * 2
    else:
        rows, bot, bt = 20 * 900, F.col("id") % 20, (F.col("id") / 60).cast("long")
    bots = spark.range(rows).select(
        address("b", bot).alias("ip"), (bt + T0).alias("event_seconds"),
        (1000 + (bot + bt) % 20).cast("int").alias("category_id"),
        F.when((bot + bt) % 4 != 0, "click").otherwise("view").alias("event_type"))
    return users.unionByName(bots)


@pytest.mark.parametrize("profile, rows", [("calm", 303_000), ("burst", 318_000)])
def test_profile_sizes(spark, profile, rows):
    assert traffic(spark, profile).count() == rows


def test_calm_traffic_bans_nobody(spark):
    assert windows.detect_bots(traffic(spark, "calm"), DetectionRule()).count() == 0


def test_burst_traffic_bans_exactly_the_bots(spark):
    events = traffic(spark, "burst")
    found = windows.detect_bots(events, DetectionRule())
    rows = found.collect()
    assert len(rows) == 600
    assert {r.ip for r in rows} == {f"2001:db8:b::{i:x}" for i in range(20)}
    episodes = bans.ban_episodes(found.select("ip", "detection_time")).collect()
    assert len(episodes) == 20
    assert {(seconds(r.ban_start), seconds(r.ban_end)) for r in episodes} == {(10, 900)}
    flagged = labels.flag_banned(events, bans.ban_episodes(found.select("ip", "detection_time")),
                                 "banned")
    assert flagged.count() == 318_000
    assert flagged.where("banned").count() == 17_400


def test_burst_traffic_through_the_live_app(spark):
    from botwatch import app
    from botwatch.functions.wire import wire_json
    from botwatch.plans.streaming_jobs import read_log
    from botwatch.session import run_dir
    from botwatch.sources import tables
    from botwatch.streaming import monitor, sinks

    root = run_dir(spark, "burst-app")
    events = traffic(spark, "burst")
    topic = events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(wire_json(F.col("event_seconds"), F.col("category_id"), F.col("ip"),
                           F.col("event_type")), "UTF-8").alias("value"),
        F.lit("clicks").alias("topic"), (F.col("event_seconds") % 3).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_seconds(F.col("event_seconds")).alias("timestamp"),
        F.lit(0).alias("timestampType"))
    topic.write.parquet(f"{root}/topic")
    out = app.AppTables(f"{root}/tables")
    queries = app.start(lambda: tables.stream_folder(spark, f"{root}/topic", "click_topic"), out,
                        trigger={"availableNow": True})
    for q in queries:
        sinks.run(q)
    log = read_log(spark, out.detection_log)
    reduced = log.groupBy("ip", "window_start").agg(F.max("events_count").alias("n")).collect()
    assert len(reduced) == 600 and {r.n for r in reduced} == {30}
    assert spark.read.parquet(out.archive).count() == 318_000
    # The traffic ends after the bots' last burst, within their ban.
    banned = monitor.read_snapshot(spark, out.monitor)["bans"].collect()
    assert {r.ip for r in banned} == {f"2001:db8:b::{i:x}" for i in range(20)}
