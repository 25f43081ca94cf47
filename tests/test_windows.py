"""Windows, the rate threshold and rule comparisons on hand-made events."""

from __future__ import annotations

from botwatch.operators import windows
from botwatch.settings import DetectionRule
from botwatch.streaming import sinks

from helpers import T0, events, many_events, most_tasks, seconds


def threshold_events(spark):
    rows = []
    rows += [("A", 0, 1, "click")] * 21
    rows += [("B", 0, 1, "click")] * 20
    rows += [("C", 9, 1, "click")] * 15 + [("C", 10, 1, "click")] * 15
    rows += [("D", 3, 1, "view")] * 21
    rows += [("E", 0, 1, "click")] * 20 + [("E", 1, 1, None)] * 5
    rows += [("F", 0, 1, "click")] * 11 + [("F", 9, 1, "view")] * 10
    return events(spark, rows)


def found(df):
    return sorted((r.ip, seconds(r.window_start), r.events_count) for r in df.collect())


def test_strict_limit_and_window_edges(spark):
    got = found(windows.detect_bots(threshold_events(spark), DetectionRule(10, limit=20)))
    assert got == [("A", 0, 21), ("D", 0, 21), ("F", 0, 21)]


def test_sliding_windows_catch_split_bursts(spark):
    got = found(windows.detect_bots(threshold_events(spark), DetectionRule(10, 5, limit=20)))
    assert got == [("A", -5, 21), ("A", 0, 21), ("C", 5, 30), ("D", -5, 21), ("D", 0, 21),
                   ("F", 0, 21)]


def test_detection_time_is_window_end(spark):
    rows = windows.detect_bots(threshold_events(spark), DetectionRule(10, limit=20)).collect()
    assert all(r.detection_time == r.window_end for r in rows)


def test_null_types_make_a_window_with_no_requests(spark):
    ev = events(spark, [("X", 0, 1, None)])
    rows = windows.request_counts(ev, DetectionRule(10)).collect()
    assert [(r.ip, r.events_count) for r in rows] == [("X", 0)]


def test_sliding_counts_every_request_twice(spark):
    ev = threshold_events(spark)
    total = sum(r.events_count for r in windows.request_counts(ev, DetectionRule(10, 5)).collect())
    assert total == 2 * ev.where("event_type is not null").count()


def test_window_not_a_multiple_of_the_slide(spark):
    ev = events(spark, [("A", 0, 1, "click"), ("A", 6, 1, "click")])
    got = sorted((seconds(r.window_start), r.events_count)
                 for r in windows.request_counts(ev, DetectionRule(7, 3)).collect())
    # Windows [s, s + 7) with s a multiple of 3.
    assert got == [(-6, 1), (-3, 1), (0, 2), (3, 1), (6, 1)]


def test_rule_sweep_matches_separate_runs_and_is_monotone(spark):
    ev = threshold_events(spark)
    sweep = {(r.window_seconds, r.limit_requests): r for r in
             windows.rule_sweep(ev, [10, 60], [10, 20, 50]).collect()}
    for (w, lim), r in sweep.items():
        d = windows.detect_bots(ev, DetectionRule(w, limit=lim)).collect()
        assert r.detections == len(d)
        assert r.ips == len({x.ip for x in d})
        assert r.bot_requests == sum(x.events_count for x in d)
    for w in (10, 60):
        counts = [sweep[(w, lim)].detections for lim in (10, 20, 50)]
        assert counts == sorted(counts, reverse=True)


def test_quantiles_are_within_rank_tolerance(spark):
    # Counts 1..100 for 100 addresses in one hour.
    rows = [(f"ip{i}", 0, 1, "click") for i in range(1, 101) for _ in range(i)]
    out = windows.request_rate_quantiles(events(spark, rows), 10, 3600).collect()[0]
    assert out.windows == 100
    for q, v in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
        assert abs(v - q * 100) <= 1 + 0.01 * 100


def test_bursts_describe_their_mix(spark):
    rows = ([("A", 0, 1, "click")] * 15 + [("A", 1, 2, "view")] * 5 + [("A", 2, 3, "Click")]
            + [("A", 3, None, None)])
    out = windows.describe_bursts(events(spark, rows), 10, 20).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.requests, r.clicks, r.views, r.categories, r.seconds_active) == (21, 15, 5, 3, 3)
    assert abs(r.click_share - 15 / 21) < 1e-12
    assert T0 == int(r.window_start.timestamp()) or seconds(r.window_start) == 0


def test_tasks_of_sliding_counts_grow_with_the_events(spark):
    """A session with a single shuffle partition does not put all events into one task."""
    counted = lambda: windows.detect_bots(many_events(spark), DetectionRule(60, 10, limit=120)).collect()
    with sinks.query_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert most_tasks(spark, counted) >= 6


def test_windows_that_cross_a_block(spark):
    """A request counts in all six windows that hold it, in whichever block they start."""
    for t in range(-T0 % 3600 - 20, -T0 % 3600 + 70, 10):
        got = found(windows.request_counts(events(spark, [("A", t, 1, "click")] * 2), DetectionRule(60, 10)))
        assert got == [("A", t - t % 10 - 10 * k, 2) for k in range(5, -1, -1)]
