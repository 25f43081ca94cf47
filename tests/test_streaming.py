"""Streaming detector: watermark, late rows, restarts and emission modes.

Each step adds one file to the input folder and runs the query with an
``availableNow`` trigger on the same checkpoint, so every step is also a
restart from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from botwatch.plans.streaming_jobs import read_log
from botwatch.session import run_dir
from botwatch.settings import MAX_UNIX_TIME, DetectionRule
from botwatch.sources import tables
from botwatch.streaming import bans as stream_bans
from botwatch.streaming import pipeline, sinks

from helpers import seconds

CLICKS = "event_time timestamp, category_id int, ip string, event_type string"
RULE = DetectionRule(window_seconds=10, limit=20, lateness_seconds=600)

STEPS = [
    [("A", 0)] * 21 + [("B", 0)] * 20 + [("C", 0)] * 20,
    [("Z", 609)],
    [("B", 5)],
    [("Z", 610)],
    [("C", 5)] + [("D", 5)] * 21,
]
# Windows written to the log after each step, as (ip, window start, count).
FINAL = [set(), set(), set(), {("A", 0, 21), ("B", 0, 21)}, {("A", 0, 21), ("B", 0, 21)}]
EARLY = [{("A", 0, 21)}, {("A", 0, 21)}, {("A", 0, 21), ("B", 0, 21)},
         {("A", 0, 21), ("B", 0, 21)}, {("A", 0, 21), ("B", 0, 21)}]


def write_step(spark, folder, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(base + dt.timedelta(seconds=t), 1000, ip, "click") for ip, t in rows]
    spark.createDataFrame(data, CLICKS).write.mode("append").parquet(folder)


def test_retried_batch_leaves_the_log_unchanged(spark):
    root = run_dir(spark, "retry")
    rows = spark.createDataFrame([("A", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 21,
                                   dt.datetime(2024, 1, 1))],
                                 "ip string, window_start timestamp, window_end timestamp, "
                                 "events_count bigint, detection_time timestamp")
    for _ in range(2):
        sinks.write_batch(rows, f"{root}/log", 7)
    assert spark.read.parquet(f"{root}/log").count() == 1


def test_click_table_keeps_late_rows(spark):
    root = run_dir(spark, "click-table")
    source = f"{root}/in"
    for rows in STEPS:
        write_step(spark, source, rows)
        decoded = (spark.readStream.schema(CLICKS).parquet(source)
                   .withColumn("accepted", F.lit(True)).withColumn("reject_reason", F.lit(None))
                   .withColumn("unix_time", F.unix_seconds("event_time"))
                   .withColumn("value_text", F.lit(None).cast("string"))
                   .withColumn("partition", F.lit(0))
                   .withColumn("offset", F.lit(0).cast("bigint")))
        sinks.run(pipeline.start_click_table(decoded, f"{root}/clicks", f"{root}/rejects",
                                             f"{root}/ck"))
    assert spark.read.parquet(f"{root}/clicks").count() == 86


def test_stream_episodes_close_behind_the_watermark(spark):
    root = run_dir(spark, "episodes")
    source = f"{root}/in"
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    batches = [[("A", 10), ("B", 10), ("B", 310), ("C", 10), ("D", 10)],
               [("C", 610), ("D", 620), ("A", 10)],
               [("Z", 2000)],
               [("Z", 4000)]]
    for rows in batches:
        data = [(ip, base + dt.timedelta(seconds=t)) for ip, t in rows]
        spark.createDataFrame(data, "ip string, detection_time timestamp").write.mode(
            "append").parquet(source)
        stream = spark.readStream.schema("ip string, detection_time timestamp").parquet(source)
        sinks.use_rocksdb_state(spark)
        episodes = stream_bans.closed_episodes(stream, 600, 600)
        sinks.run(sinks.start(episodes, sinks.batch_sink(f"{root}/out"), f"{root}/ck", "append"))
    out = spark.read.parquet(f"{root}/out").collect()
    got = sorted((r.ip, seconds(r.ban_start), seconds(r.ban_end), r.detections) for r in out)
    # The final watermark is 4000 - 600 = 3400: Z's ban from 2000 closed, the one from 4000 not.
    assert got == [("A", 10, 610, 1), ("B", 10, 910, 2), ("C", 10, 1210, 2),
                   ("D", 10, 610, 1), ("D", 620, 1220, 1), ("Z", 2000, 2600, 1)]


def test_live_app_runs_detector_and_archiver(spark, small):
    from botwatch import app
    from botwatch.sources import tables
    root = run_dir(spark, "app")
    out = app.AppTables(root)
    records = lambda: tables.stream_table(spark, small, "click_topic")
    queries = app.start(records, out, trigger={"availableNow": True})
    for q in queries:
        sinks.run(q)
    archived = spark.read.parquet(out.archive)
    topic_rows = tables.click_topic(spark, small)
    rejected = spark.read.parquet(out.quarantine).count()
    assert archived.count() + rejected == topic_rows.count()
    assert archived.select("id").distinct().count() == archived.count()
    assert read_log(spark, out.detection_log).count() > 0


def test_live_app_command_line_backfill(spark, small):
    from botwatch import app
    from botwatch.sources import tables
    root = run_dir(spark, "app-cli")
    tables.click_topic(spark, small).write.parquet(f"{root}/mirror")
    app.main(["--mirror", f"{root}/mirror", "--tables", f"{root}/out", "--available-now",
              "--limit", "20", "--emit", "final"])
    archived = spark.read.parquet(f"{root}/out/archive").count()
    rejected = spark.read.parquet(f"{root}/out/quarantine").count()
    assert archived + rejected == tables.click_topic(spark, small).count()
    assert read_log(spark, f"{root}/out/detection_log").count() > 0


def test_streaming_jobs_on_empty_tables(spark):
    from botwatch.plans import streaming_jobs as jobs
    from botwatch.schemas import TABLE_SCHEMAS
    root = run_dir(spark, "empty-tables")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.topic_ingest_stream, jobs.detection_stream, jobs.detection_stream_early,
                jobs.stream_request_counts, jobs.stream_transitions, jobs.stream_ban_episodes,
                jobs.stream_releases, jobs.archive_stream, jobs.detect_and_archive_app):
        assert job(spark, root).count() == 0, job.__name__


def test_wrong_event_times_do_not_end_bans(spark):
    """Two of seven events are dated at the ends of the accepted range."""
    events = spark.createDataFrame([("A", t) for t in (1000, 1001, 1002, 0, MAX_UNIX_TIME)]
                                   + [("B", 1000), ("B", 1003)], "ip string, event_seconds bigint")
    asked = []

    def ban_rows(session, since, until):
        asked.append((since, until))
        return session.range(1).select(F.lit("A").alias("ip"), F.timestamp_seconds(F.lit(900)).alias("detection_time"))

    labelled = pipeline.snapshot_labeller(ban_rows, 600)(events).collect()
    assert len(labelled) == 7 and all(r.is_bot == (r.ip == "A") for r in labelled)
    assert asked == [(401, 1001)]


def test_labeller_reads_only_the_days_with_events(spark):
    """One event at the epoch among today's doesn't make it ask for the days in between."""
    asked = []

    def ban_rows(session, since, until):
        asked.append((since, until))
        return session.createDataFrame([("a", dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc))],
                                       "ip string, detection_time timestamp")

    noon = 1704110400
    events = spark.createDataFrame([("a", 0), ("a", noon + 5), ("a", noon + 86400), ("b", noon)], "ip string, event_seconds bigint")
    rows = pipeline.history_labeller(ban_rows, 600)(events).collect()
    assert asked == [(-600, 0), (noon - 600, noon + 86400)]
    assert {(r.ip, r.event_seconds) for r in rows if r.is_bot} == {("a", noon + 5)} and len(rows) == 4


def test_app_decodes_each_record_once(spark, small):
    """Only the decoder's plan reads the topic; the other queries read its table."""
    from botwatch import app
    out = app.AppTables(run_dir(spark, "decode-once"))
    reads = []

    def records():
        reads.append(1)
        return tables.stream_table(spark, small, "click_topic")

    queries = app.start(records, out, trigger={"availableNow": True})
    for query in queries:
        sinks.run(query)
    sources = [query.lastProgress.sources[0].description for query in queries]
    assert len(reads) == 1
    assert [out.decoded in source for source in sources] == [False, True, True, True]
