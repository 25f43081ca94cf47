"""Bursts at any offset against a count of every span."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botwatch.operators import bursts
from botwatch.streaming import sinks

import helpers


def brute_force(times: list[int], span: int, limit: int) -> list[tuple[int, int, int, int]]:
    counts = Counter(times)
    fast = {s: n for s in range(min(times) - span, max(times) + 1)
            if (n := sum(counts[t] for t in range(s, s + span))) > limit}
    groups: list[list[int]] = []
    for s in sorted(fast):
        if groups and s <= groups[-1][-1] + span:
            groups[-1].append(s)
        else:
            groups.append([s])
    found = []
    for group in groups:
        inside = [t for t in times if group[0] <= t < group[-1] + span]
        found.append((min(inside), max(inside), len(inside), max(fast[s] for s in group)))
    return found


def found(spark, rows, **rule):
    out = bursts.rate_bursts(helpers.events(spark, rows), **rule).collect()
    got: dict[str, list] = {}
    for r in out:
        got.setdefault(r.ip, []).append((int(helpers.seconds(r.burst_start)), int(helpers.seconds(r.burst_end)),
                                         r.requests, r.peak_requests))
    return {ip: sorted(rows) for ip, rows in got.items()}


def test_burst_across_a_window_edge(spark):
    rows = [("a", 8, 1, "click")] * 11 + [("a", 11, 1, "view")] * 11 + [("a", 9, 1, None)] * 40
    assert found(spark, rows) == {"a": [(8, 11, 22, 22)]}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from("abc"), st.lists(st.integers(0, 90), min_size=1, max_size=60), min_size=1))
def test_bursts_equal_brute_force(spark, times):
    """Buckets are short here, so that most bursts cross several."""
    rows = [(ip, t, 1, "click") for ip, seconds in times.items() for t in seconds]
    expected = {ip: b for ip, seconds in times.items() if (b := brute_force(seconds, 5, 3))}
    assert found(spark, rows, span_seconds=5, limit=3, bucket_seconds=7) == expected


def test_tasks_grow_with_the_requests(spark):
    """A session with a single shuffle partition does not put all requests into one task."""
    with sinks.query_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert helpers.most_tasks(spark, lambda: bursts.rate_bursts(helpers.many_events(spark)).collect()) >= 6
