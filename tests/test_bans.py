"""Ban lifecycle: active and released addresses, episodes, timeline, store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from botwatch.operators import bans, labels

from helpers import T0, detections, events, seconds

LIFECYCLE = [("A", 10), ("B", 10), ("B", 310), ("C", 10), ("C", 610), ("D", 10), ("D", 620)]


def at(t: int):
    return F.timestamp_seconds(F.lit(T0 + t))


@pytest.mark.parametrize("as_of, active, released", [
    (9, "", ""),
    (10, "ABCD", ""),
    (609, "ABCD", ""),
    (610, "BC", "AD"),
    (620, "BCD", "A"),
    (910, "CD", "AB"),
    (1220, "", "ABCD"),
])
def test_active_and_released(spark, as_of, active, released):
    d = detections(spark, LIFECYCLE)
    got_active = sorted(r.ip for r in bans.active_bans(d, at(as_of)).collect())
    got_released = sorted(r.ip for r in bans.released_ips(d, at(as_of)).collect())
    assert "".join(got_active) == active
    assert "".join(got_released) == released
    listed = sorted(r.ip for r in bans.banned_ips(d, at(as_of)).collect())
    assert listed == got_active


def test_expiry_columns(spark):
    d = detections(spark, LIFECYCLE)
    row = bans.active_bans(d, at(400)).where("ip = 'B'").collect()[0]
    assert (seconds(row.detection_time), seconds(row.expires_at)) == (310, 910)


def test_episodes_merge_touching_bans(spark):
    d = detections(spark, LIFECYCLE + [("B", 310)])
    got = sorted((r.ip, seconds(r.ban_start), seconds(r.ban_end), r.detections)
                 for r in bans.ban_episodes(d).collect())
    assert got == [("A", 10, 610, 1), ("B", 10, 910, 2), ("C", 10, 1210, 2),
                   ("D", 10, 610, 1), ("D", 620, 1220, 1)]


def test_episodes_across_time_buckets(spark):
    # A ban chain crossing many one-minute buckets stays one episode.
    chain = [("H", t) for t in range(0, 4000, 590)] + [("H", 5000)]
    d = detections(spark, chain)
    got = sorted((seconds(r.ban_start), seconds(r.ban_end), r.detections)
                 for r in bans.ban_episodes(d, 600, bucket_seconds=60).collect())
    assert got == [(0, 3540 + 600, 7), (5000, 5600, 1)]


def test_burst_profile_gives_one_episode_per_bot(spark):
    # 20 bots detected in every 10-second window from 10 to 300.
    d = detections(spark, [(f"bot{i}", t) for i in range(20) for t in range(10, 301, 10)])
    eps = bans.ban_episodes(d).collect()
    assert len(eps) == 20
    assert {(seconds(r.ban_start), seconds(r.ban_end)) for r in eps} == {(10, 900)}


def test_ban_time_per_ip(spark):
    d = detections(spark, LIFECYCLE)
    rows = {r.ip: r for r in bans.ban_time_per_ip(bans.ban_episodes(d)).collect()}
    assert rows["D"].episodes == 2 and rows["D"].banned_seconds == 1200.0
    assert rows["C"].episodes == 1 and rows["C"].banned_seconds == 1200.0


def test_timeline_counts_banned_addresses_per_minute(spark):
    d = detections(spark, [("A", 30), ("A", 30), ("B", 600)])
    rows = bans.ban_timeline(d, at(0), 12, 60).collect()
    got = [(seconds(r.minute_start), r.banned_ips, r.new_detections) for r in rows]
    got.sort()
    assert got[0] == (0, 0, 2)
    assert got[1] == (60, 1, 0)
    assert got[10] == (600, 2, 1)
    assert got[11] == (660, 1, 0)
    assert len(got) == 12


def test_store_upsert_is_idempotent(spark):
    store = detections(spark, [("A", 0), ("Z", 5)])
    log = detections(spark, [("A", 100), ("A", 50), ("B", 7)])
    once = bans.upsert_bans(store, log)
    twice = bans.upsert_bans(once.select("ip", "detection_time"), log)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.ip: seconds(r.detection_time) for r in once.collect()} == {"A": 100, "B": 7, "Z": 5}


def test_reconcile_store_with_log(spark):
    store = detections(spark, [("A", 0), ("S", 5)])
    log = detections(spark, [("A", 0), ("L", 100), ("OLD", -700)])
    rows = {r.ip: r.status for r in bans.reconcile_store(store, log, at(200)).collect()}
    assert rows == {"A": "both", "S": "store_only", "L": "log_only"}


def test_point_in_time_labels(spark):
    d = detections(spark, [("A", 10), ("A", 10), ("A", 300), ("B", 0)])
    ev = events(spark, [("A", 9, 1, "click"), ("A", 10, 1, "click"), ("A", 899, 1, "click"),
                        ("A", 900, 1, "click"), ("a", 50, 1, "click"), (None, 50, 1, "click"),
                        ("B", 599, 1, None), ("B", 600, 1, "view")])
    flagged = labels.flag_banned(ev, bans.ban_episodes(d), "banned", bucket_seconds=60)
    got = sorted((r.ip or "", r.event_seconds - T0, r.banned) for r in flagged.collect())
    assert got == [("", 50, False), ("A", 9, False), ("A", 10, True), ("A", 899, True),
                   ("A", 900, False), ("B", 599, True), ("B", 600, False), ("a", 50, False)]


def test_traffic_per_episode_keeps_quiet_episodes(spark):
    d = detections(spark, [("A", 0), ("Q", 0)])
    ev = events(spark, [("A", 5, 1, "click"), ("A", 6, 2, "view"), ("A", 7, 2, None),
                        ("A", 700, 1, "click")])
    rows = {r.ip: (r.requests, r.clicks, r.categories)
            for r in labels.episode_traffic(ev, bans.ban_episodes(d)).collect()}
    assert rows == {"A": (2, 1, 2), "Q": (0, 0, 0)}


def test_detection_delays(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(base, base), (base, base + dt.timedelta(seconds=700.5))],
        "window_end timestamp, detection_time timestamp")
    r = bans.detection_delays(log).collect()[0]
    assert (r.detections, r.prompt, r.delayed, r.late_bans) == (2, 1, 1, 1)
    assert r.max_delay_seconds == 700.5


def test_single_address_lookup(spark):
    d = detections(spark, LIFECYCLE)
    assert bans.is_banned(d, "B", at(900))
    assert not bans.is_banned(d, "A", at(610))
    assert not bans.is_banned(d, "b", at(100))
