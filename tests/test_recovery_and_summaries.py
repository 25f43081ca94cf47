"""Recovered records, hourly summaries and saved state against plain Python or exact counts."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from botwatch.operators import decode, recovery, summaries
from botwatch.plans import archive_reports, streaming_jobs, topic_reports
from botwatch.session import run_dir
from botwatch.sources import tables

from test_job_laws import duck

LAST = 253402300799


def repaired(value: bytes | None):
    """The click in a faulty record, by the rules of repair, or None."""
    start = (value or b"").find(b"{")
    if start < 0:
        return None
    try:
        record = json.loads(value[start:].decode())
    except ValueError:
        return None

    def number(x):
        return int(x) if isinstance(x, str) and re.fullmatch("[0-9]+", x) else x
    t, category = number(record.get("unix_time")), number(record.get("category_id"))
    if type(t) is not int or type(record.get("ip")) is not str or type(record.get("type")) not in (str, type(None)):
        return None
    t = t // 1000 if t > LAST else t
    if not 0 <= t <= LAST or not (category is None or type(category) is int and abs(category) < 2 ** 31):
        return None
    return t, category, record["ip"], record.get("type")


# Made up: records with the faults that producers make, alone and together.
FAULTY = [b'\xff\xc3{"unix_time": "0017", "ip": "a", "category_id": "5"}', b'x{"unix_time": 1714955658123, "ip": "a"}',
          b'{"unix_time": "1714955658123", "ip": "a", "type": null}', b'{"unix_time": "-5", "ip": "a"}', b'{"unix_time": 1.5, "ip": "a"}',
          b'{"unix_time": 5, "ip": "a", "category_id": "99999999999"}', b'[{"unix_time": 5, "ip": "a"}]', b'{"unix_time": 5, "ip": 7}',
          b'{"unix_time": 9223372036854775807, "ip": "a"}', b'{"unix_time": " 5", "ip": "a"}', b"", b"{", None]


def test_repairs(spark):
    rows = spark.createDataFrame([(i, value) for i, value in enumerate(FAULTY)], "offset bigint, value binary")
    found = recovery.repair(rows.select("offset", F.col("value").cast("string").alias("value_text"))).where("accepted")
    got = {r.offset: (r.unix_time, r.category_id, r.ip, r.event_type) for r in found.collect()}
    assert got == {i: click for i, value in enumerate(FAULTY) if (click := repaired(value))}
    assert set(got) == {0, 1, 2}


@pytest.mark.parametrize("tables_set", ["small", "odd"])
def test_recovered_clicks(spark, request, tables_set):
    folder = request.getfixturevalue(tables_set)
    sound = {(r.partition, r.offset) for r in topic_reports.decode_clicks(spark, folder).collect()}
    expected = sorted((r.partition, r.offset, *click) for r in tables.click_topic(spark, folder).collect()
                      if (r.partition, r.offset) not in sound and (click := repaired(r.value)))
    out = streaming_jobs.quarantine_recovery(spark, folder).withColumn("event_time", F.unix_seconds("event_time"))
    assert sorted(map(tuple, out.collect()), key=lambda r: r[:2]) == expected


@pytest.mark.parametrize("tables_set", ["small", "odd"])
def test_range_report_from_summaries(spark, request, tables_set):
    folder = request.getfixturevalue(tables_set)
    events = duck(folder, "SELECT time // 3600, ip, type FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL")
    out = archive_reports.traffic_range_report(spark, folder).collect()
    assert len(out) == 2 * len({hour for hour, _, _ in events})
    for r in out:
        end = int(r.range_end.timestamp()) // 3600
        inside = [(ip, kind) for hour, ip, kind in events if end - r.range_hours <= hour < end]
        counts: dict[str, int] = {}
        for ip, kind in inside:
            counts[ip] = counts.get(ip, 0) + (kind is not None)
        assert r.requests == sum(counts.values())
        assert abs(r.distinct_ips - len(counts)) <= 0.05 * len(counts)
        assert counts[r.top_ip] >= 0.95 * max(counts.values())
        assert abs(r.top_requests - counts[r.top_ip]) <= 0.05 * counts[r.top_ip]


def test_a_new_hour_leaves_the_others_alone(spark, small):
    path = run_dir(spark, "summaries")
    events = decode.events_from_archive(tables.click_archive(spark, small))
    hours = summaries.hourly_summaries(events)
    first = hours.agg(F.min("hour")).first()[0]
    summaries.write_summaries(hours.where(F.col("hour") != first), path)
    files = set(spark.read.parquet(path).inputFiles())
    summaries.write_summaries(hours.where(F.col("hour") == first), path)
    after = set(spark.read.parquet(path).inputFiles())
    assert files < after and len(after) == len(files) + 1
