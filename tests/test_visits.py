"""Visits: where one ends and the next begins."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from botwatch.operators.visits import visits

from helpers import events, seconds


def test_pause_of_ten_minutes_stays_in_the_visit(spark):
    rows = [("a", 599, 3, "click"), ("a", 1199, None, None), ("a", 1199, 2, "view"), ("a", 1199, 3, "view"),
            ("a", 1800, None, "click"), ("b", 599, 1, "click")]
    found = {(r.ip, seconds(r.visit_start)): tuple(r)[3:] for r in visits(events(spark, rows)).collect()}
    assert found == {("a", 599): (4, 3, 1, 2, 3, 3), ("a", 1800): (1, 1, 1, 0, None, None), ("b", 599): (1, 1, 1, 1, 1, 1)}


def expected_visits(rows, pause):
    """Each visit's address, start, end, events, requests, clicks, categories, first and last category."""
    out, sortable = [], lambda row: (row[0], row[1], row[2] is not None, row[2] or 0)
    for ip, own in groupby(sorted(rows, key=sortable), key=lambda row: row[0]):
        found = []
        for row in own:
            if not found or row[1] - found[-1][-1][1] > pause:
                found.append([])
            found[-1].append(row)
        for visit in found:
            known = [category for _, _, category, _ in visit if category is not None]
            kinds = [kind for *_, kind in visit if kind is not None]
            out.append((ip, visit[0][1], visit[-1][1], len(visit), len(kinds), kinds.count("click"), len(set(known)),
                        known[0] if known else None, known[-1] if known else None))
    return out


def test_visits_equal_brute_force(spark):
    """Visits over many buckets, with repeated rows, equal times and nulls."""
    rng = random.Random(4)
    rows = [(rng.choice("abcdef"), 50 * rng.randrange(900), rng.choice([None, 1, 2, 3]), rng.choice([None, "click", "view"]))
            for _ in range(500)]
    rows += rows[:40]
    for pause in (100, 600):
        found = [(r.ip, seconds(r.visit_start), seconds(r.visit_end), *tuple(r)[3:]) for r in visits(events(spark, rows), pause).collect()]
        assert len(found) > 10
        assert sorted(found, key=lambda row: row[:2]) == expected_visits(rows, pause)


def test_events_without_address_or_time_are_in_no_visit(spark):
    rows = events(spark, [(None, 1, 1, "click"), ("a", 5, 1, "click")])
    untimed = rows.withColumn("event_seconds", F.lit(None).cast("bigint"))
    assert [(r.ip, r.events) for r in visits(rows.unionByName(untimed)).collect()] == [("a", 1)]


def test_events_are_read_once_and_shuffled_twice(spark, tmp_path):
    events(spark, [("a", 1, 1, "click")]).write.parquet(f"{tmp_path}/events")
    found = visits(spark.read.parquet(f"{tmp_path}/events"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 2
