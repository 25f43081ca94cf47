"""Click rates and category transitions over the look-back."""

from __future__ import annotations

from botwatch.operators import activity

from helpers import T0, events, seconds

# Made-up look-back fixture; as_of is T0 + 600, so the look-back is [0, 600).
ROWS = [("A", -1, 1009, "click"), ("A", 0, 1000, "view"), ("A", 5, 1001, "click"),
        ("A", 5, 1001, "view"), ("A", 300, 1000, "view"), ("A", 599, 1001, None),
        ("A", 600, 1002, "click"), ("B", 10, 1005, "click")]


def test_click_rates(spark):
    rows = {r.ip: r for r in activity.click_rates(events(spark, ROWS), T0 + 600, 600).collect()}
    a, b = rows["A"], rows["B"]
    assert (a.requests, a.clicks, a.views) == (4, 1, 3)
    assert abs(a.clicks_per_minute - 0.1) < 1e-12 and a.click_share == 0.25
    assert (b.requests, b.clicks, b.views, b.click_share) == (1, 1, 0, 1.0)


def test_transitions(spark):
    got = sorted((r.ip, r.from_category, r.to_category, r.transitions)
                 for r in activity.transitions(events(spark, ROWS), T0 + 600, 600).collect())
    assert got == [("A", 1000, 1001, 2), ("A", 1001, 1000, 1), ("A", 1001, 1001, 1)]


def test_transitions_cross_bucket_edges(spark):
    rows = [("A", t, 1000 + (t // 7) % 3, "click") for t in range(0, 600, 7)]
    rows += [("A", 14, 1001, "click")] * 3
    ev = events(spark, rows)
    small = activity.transitions(ev, T0 + 600, 600)
    pairs = activity.consecutive_pairs(ev, bucket_seconds=60)
    expected = {}
    ordered = sorted((t, c) for _, t, c, _ in rows)
    for (_, c1), (_, c2) in zip(ordered, ordered[1:]):
        expected[(c1, c2)] = expected.get((c1, c2), 0) + 1
    assert {(r.from_category, r.to_category): r.transitions for r in small.collect()} == expected
    counted = {}
    for r in pairs.collect():
        counted[(r.from_category, r.to_category)] = counted.get(
            (r.from_category, r.to_category), 0) + r.transitions
    assert counted == expected


def test_transitions_sum_to_rows_minus_one(spark):
    rows = [("A", t % 50, 1000 + t % 4, None) for t in range(200)]
    out = activity.transitions(events(spark, rows), T0 + 600, 600).collect()
    assert sum(r.transitions for r in out) == 199


def test_rolling_rates_cover_ten_windows(spark):
    ev = events(spark, [("A", 125, 1, "click")])
    rows = activity.rolling_click_rates(ev, 600, 60).collect()
    assert sorted(seconds(r.window_start) for r in rows) == [120 - 60 * k for k in range(10)][::-1]
    assert all(r.requests == 1 and r.clicks == 1 for r in rows)


def test_user_activity_leaves_out_banned(spark):
    banned = spark.createDataFrame([("B",)], "ip string")
    rows = {r.ip: r for r in
            activity.user_activity(events(spark, ROWS), banned, T0 + 600, 600).collect()}
    assert set(rows) == {"A"}
    a = rows["A"]
    assert (a.requests, a.clicks, a.categories, a.transitions) == (4, 1, 2, 4)


def test_transition_matrix_counts_addresses(spark):
    rows = [("A", 0, 1, "click"), ("A", 1, 2, "click"), ("B", 0, 1, None), ("B", 1, 2, "view"),
            ("B", 2, 2, "view")]
    got = {(r.from_category, r.to_category): (r.transitions, r.ips)
           for r in activity.transition_matrix(events(spark, rows)).collect()}
    assert got == {(1, 2): (2, 2), (2, 2): (1, 1)}
