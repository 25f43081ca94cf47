"""The live monitor over several micro-batches, and the merge of archive batches."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from botwatch.operators import archive, behaviour, compaction, decode, relay
from botwatch.schemas import ARCHIVE_ROW, SPOOL_LINE, TOPIC_RECORD
from botwatch.session import run_dir
from botwatch.settings import DetectionRule
from botwatch.sources import tables
from botwatch.streaming import monitor, sinks

from helpers import T0, seconds


def send(spark, folder, first_offset, sent, records):
    """Add made-up records, ``(ip, seconds after T0, category)``, all sent at one time."""
    rows = [(json.dumps({"unix_time": T0 + t, "ip": ip, "category_id": c, "type": "click"}), first_offset + i)
            for i, (ip, t, c) in enumerate(records)]
    frame = spark.createDataFrame(rows, "text string, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), F.encode("text", "UTF-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_seconds(F.lit(T0 + sent)).alias("timestamp"),
        F.lit(0).alias("timestampType"))
    frame.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("slide", [None, 5])
def test_monitor_bans_and_releases(spark, slide):
    root = run_dir(spark, "monitor")
    rule = DetectionRule(10, slide, 20)

    def step(first_offset, sent, records):
        send(spark, f"{root}/in", first_offset, sent, records)
        decoded = decode.decode_topic(tables.stream_folder(spark, f"{root}/in", "click_topic"), keep=("timestamp",))
        sinks.run(monitor.start_monitor(decoded, f"{root}/out", f"{root}/ck", rule))
        found = monitor.read_snapshot(spark, f"{root}/out")
        return ({r.ip: seconds(r.banned_until) for r in found["bans"].collect()},
                {r.ip: r.clicks for r in found["rates"].collect()},
                {(r.ip, r.from_category, r.to_category): r.transitions for r in found["transitions"].collect()})

    # A window's count is completed by a later micro-batch; a wrong time far ahead changes nothing.
    assert step(0, 20, [("bot", 3, 1)] * 15 + [("calm", 4, 1), ("far", 10 ** 9, 1)]) == (
        {}, {"bot": 15, "calm": 1}, {("bot", 1, 1): 14})
    assert [(r.offset, r.ip) for r in monitor.read_ahead(spark, f"{root}/out").collect()] == [(16, "far")]
    assert step(100, 30, [("bot", 3, 1)] * 6 + [("calm", 5, 2)]) == (
        {"bot": 610}, {"bot": 21, "calm": 2}, {("bot", 1, 1): 20, ("calm", 1, 2): 1})
    # One second before the release, and at it.
    assert step(200, 608, [("calm", 600, 3)])[0] == {"bot": 610}
    assert step(300, 609, [("calm", 601, 3)]) == ({}, {"calm": 2}, {("calm", 3, 3): 1})


def test_report_releases_by_the_clock(spark):
    """A snapshot may be old; its bans end all the same."""
    ban = spark.createDataFrame([("a", T0, T0 + 600)], "ip string, d bigint, u bigint").select(
        "ip", F.timestamp_seconds("d").alias("detection_time"), F.timestamp_seconds("u").alias("banned_until"))
    tables_ = {name: spark.createDataFrame([], schema) for name, schema in monitor.SNAPSHOTS.items()} | {"bans": ban}
    at = lambda t: [r.ip for r in monitor.report(tables_, F.timestamp_seconds(F.lit(T0 + t))).collect()]
    assert (at(599), at(600)) == (["a"], [])
    assert monitor.report(tables_).isEmpty()


def test_empty_monitor(spark):
    assert all(t.isEmpty() for t in monitor.read_snapshot(spark, run_dir(spark, "monitor")).values())


def test_merge_survives_a_stop_and_new_batches(spark, monkeypatch):
    root = run_dir(spark, "merge")
    landed, merged = f"{root}/archive", f"{root}/merged"

    def land(batch, times):
        rows = spark.createDataFrame([(f"{batch}-{i}", "click", "a", False, t, 1) for i, t in enumerate(times)], ARCHIVE_ROW)
        archive.write_by_date(archive.with_event_date(rows).withColumn("batch_id", F.lit(batch)), landed, ("batch_id",))

    def ids():
        return sorted(r.id for r in compaction.read_archive(spark, landed, merged).collect())

    assert compaction.merge_batches(spark, landed, merged) == 0
    land(0, [T0, T0 + 86400, None])
    land(1, [T0])
    everything = ["0-0", "0-1", "0-2", "1-0"]
    assert ids() == everything

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(compaction, "_commit", stop)
        compaction.merge_batches(spark, landed, merged)
    assert ids() == everything
    assert compaction.merge_batches(spark, landed, merged) == 4
    assert ids() == everything
    land(2, [T0])
    assert ids() == [*everything, "2-0"]
    assert compaction.merge_batches(spark, landed, merged) == 1
    assert compaction.merge_batches(spark, landed, merged) == 0
    assert ids() == [*everything, "2-0"]


def test_publishing_missing_lines_empties_the_report(spark, monkeypatch):
    monkeypatch.setattr(relay, "BLOCK", 2)
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(["a"] * 5 + ["a\r", "", "b"])], SPOOL_LINE)
    topic = spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate([b"b", b"b", b"\xff", None])],
                                  TOPIC_RECORD)
    report = relay.lost_lines(lines, topic)
    assert {r.value: r.missing for r in report.collect()} == {"a": 5, "a\r": 1, "": 1}
    sent = topic.select("value").unionByName(relay.missing_messages(report).select("value"))
    assert sent.count() == 11
    assert relay.lost_lines(lines, sent).isEmpty()


@pytest.mark.parametrize("labels", [[], [False, False], [True, True], [True, False]])
def test_scores_stay_in_range(spark, labels):
    path = f"{run_dir(spark, 'behaviour')}/model"
    past = [(str(i), "click", str(i), flag, T0 + i, i) for i, flag in enumerate(labels)]
    behaviour.learn(spark.createDataFrame(past, ARCHIVE_ROW), path)
    now = [("x", None, "a", None, T0, None), ("y", None, "b", True, T0, None)]
    rows = {r.ip: r for r in behaviour.score(spark.createDataFrame(now, ARCHIVE_ROW), path).collect()}
    assert 0 <= rows["a"].score <= 1 and rows["a"].score == rows["b"].score
    assert (rows["a"].flagged, rows["b"].flagged) == (False, True)


def test_learnt_score_finds_later_bots(spark, data_dir):
    from botwatch.plans import archive_reports
    rows = archive_reports.bot_behaviour_score(spark, f"{data_dir}/sf0.1").collect()
    bots = [r.score for r in rows if r.flagged]
    others = [r.score for r in rows if not r.flagged]
    assert min(len(bots), len(others)) >= 50
    better = sum((b > o) + (b == o) / 2 for b in bots for o in others)
    assert better >= 0.95 * len(bots) * len(others)
