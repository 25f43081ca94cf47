"""Jobs whose output SQL cannot pin down: approximate counts, ids, laws.

Each is checked against a brute-force answer computed here, an exact
round trip, or the laws its output must satisfy.
"""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from botwatch.operators import decode
from botwatch.plans import archive_reports, streaming_jobs, topic_reports
from botwatch.sources import tables
from botwatch.streaming import pipeline, sinks

import compare

FOLDERS = ["small", "odd"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in compare.TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("tables_set", FOLDERS)
def test_distinct_ips_hourly_within_five_percent(spark, request, tables_set):
    folder = request.getfixturevalue(tables_set)
    exact = {r[0]: r[1:] for r in duck(folder, """
        SELECT time - time % 3600, count(*), count(type), count(DISTINCT ip) FROM click_archive
        WHERE ip IS NOT NULL AND time IS NOT NULL GROUP BY 1""")}
    got = archive_reports.distinct_ips_hourly(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, requests, ips = exact[int(r.hour_start.timestamp())]
        assert (r.rows, r.requests) == (rows, requests)
        assert abs(r.distinct_ips - ips) <= 0.05 * ips


@pytest.mark.parametrize("tables_set", FOLDERS)
def test_request_rate_quantiles_rank_tolerance(spark, request, tables_set):
    folder = request.getfixturevalue(tables_set)
    counts = {}
    for hour, n in duck(folder, """
            SELECT (time - time % 10) - (time - time % 10) % 3600, count(type) FROM click_archive
            WHERE ip IS NOT NULL AND time IS NOT NULL GROUP BY ip, time - time % 10
            HAVING count(type) > 0"""):
        counts.setdefault(hour, []).append(n)
    got = archive_reports.request_rate_quantiles(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        values = sorted(counts[int(r.hour_start.timestamp())])
        n = len(values)
        assert r.windows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Some rank holding value v lies within 0.01 * n of q * n.
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("tables_set", FOLDERS)
def test_decode_rejects_split_the_topic(spark, request, tables_set):
    folder = request.getfixturevalue(tables_set)
    topic = tables.click_topic(spark, folder)
    clicks = {(r.partition, r.offset) for r in topic_reports.decode_clicks(spark, folder).collect()}
    rejects = topic_reports.decode_rejects(spark, folder).collect()
    keys = {(r.partition, r.offset) for r in rejects}
    assert not clicks & keys
    assert len(clicks) + len(rejects) == topic.count()
    texts = {(r.partition, r.offset): r.value_text for r in
             decode.payload_text(topic).collect()}
    assert all(r.value_text == texts[(r.partition, r.offset)] and r.reason for r in rejects)


@pytest.mark.parametrize("tables_set", FOLDERS)
def test_archive_replay_decodes_to_the_archive(spark, request, tables_set):
    folder = request.getfixturevalue(tables_set)
    messages = archive_reports.archive_replay(spark, folder)
    assert messages.where(F.col("key").isNotNull()).count() == 0
    as_topic = messages.select("key", "value", F.lit("t").alias("topic"),
                               F.lit(0).alias("partition"),
                               F.monotonically_increasing_id().alias("offset"),
                               F.current_timestamp().alias("timestamp"),
                               F.lit(0).alias("timestampType"))
    decoded = decode.decode_topic(as_topic)
    assert decoded.where(~F.col("accepted")).count() == 0
    got = Counter(tuple(r) for r in decoded.select(
        "unix_time", "category_id", "ip", "event_type").collect())
    expected = Counter(tuple(r) for r in duck(folder, """
        SELECT time, category_id, ip, type FROM click_archive
        WHERE ip IS NOT NULL AND time IS NOT NULL"""))
    assert got == expected


ARCHIVED = topic_reports.TOPIC_DECODED + """
SELECT epoch(event_time)::BIGINT AS time, event_type AS type, ip, category_id FROM d WHERE accepted
"""


def archive_without_ids(df):
    return Counter(tuple(r) for r in df.select("time", "type", "ip", "category_id").collect())


@pytest.mark.parametrize("job, ban_sql", [
    (streaming_jobs.archive_stream, """
        SELECT ip, detection_time FROM ban_store WHERE detection_time IS NOT NULL
        UNION ALL SELECT ip, detection_time FROM detection_log"""),
    (streaming_jobs.detect_and_archive_app, None),
], ids=["archive_stream", "detect_and_archive_app"])
def test_archive_pipelines(spark, small, job, ban_sql):
    out = job(spark, small)
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert archive_without_ids(out) == Counter(duck(small, ARCHIVED))
    if ban_sql is None:
        ban_sql = ("WITH d2 AS (" + topic_reports.TOPIC_DETECTIONS_SQL + ") "
                   "SELECT ip, detection_time FROM d2")
    expected = Counter(duck(small, f"""
        WITH b AS ({ban_sql}),
        a AS ({ARCHIVED})
        SELECT time, type, ip, category_id,
               EXISTS (SELECT 1 FROM b WHERE b.ip = a.ip AND b.detection_time <= to_timestamp(a.time)
                       AND to_timestamp(a.time) < b.detection_time + INTERVAL 600 SECOND) AS is_bot
        FROM a"""))
    got = Counter(tuple(r) for r in out.select("time", "type", "ip", "category_id",
                                               "is_bot").collect())
    assert got == expected
    again = job(spark, small)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in rows)


def test_processing_clock_detections_match_event_clock_windows(spark, small):
    event = streaming_jobs.detection_stream(spark, small)
    wall = streaming_jobs.processing_clock_detections(spark, small)
    key = lambda df: sorted((r.ip, r.window_start, r.events_count) for r in df.collect())
    assert key(wall) == key(event)
    stamps = [r.detection_time for r in wall.collect()]
    assert all(t > r.window_end for t, r in zip(stamps, wall.collect()))


def test_live_ban_labels_keep_every_event(spark, small):
    out = streaming_jobs.live_ban_labels(spark, small)
    assert archive_without_ids(out) == Counter(duck(small, ARCHIVED))
    assert out.where(F.col("is_bot").isNull()).count() == 0
    # A live label can only be true for an address the detector flagged.
    detected = {r.ip for r in topic_reports.topic_detections(spark, small).collect()}
    assert {r.ip for r in out.where("is_bot").collect()} <= detected


def test_finished_detections_flag_later_events(spark, small):
    paths = streaming_jobs.new_run(spark, "labels_after_detection")
    decoded = streaming_jobs.decoded_topic_stream(spark, small)
    log = paths.table("detection_log")
    streaming_jobs.run_detection(spark, decoded, paths, "early", quarantine=False)
    labeller = pipeline.snapshot_labeller(streaming_jobs._ban_rows(small, log, with_store=False), 600)
    sinks.run(pipeline.start_archiver(decoded, labeller, paths.table("archive"), paths.checkpoint("archive")))
    flagged = {r.ip for r in spark.read.parquet(paths.table("archive")).where("is_bot").collect()}
    assert flagged and flagged <= {r.ip for r in spark.read.parquet(log).collect()}


def test_stream_distinct_ips_within_five_percent(spark, small):
    exact = {r[0]: r[1:] for r in duck(small, topic_reports.TOPIC_DECODED + """
        SELECT epoch(event_time)::BIGINT - epoch(event_time)::BIGINT % 60, count(*),
               count(event_type), count(DISTINCT ip) FROM d WHERE accepted GROUP BY 1""")}
    got = streaming_jobs.stream_distinct_ips(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        records, requests, ips = exact[int(r.window_start.timestamp())]
        assert (r.records, r.requests) == (records, requests)
        assert abs(r.distinct_ips - ips) <= 0.05 * ips
