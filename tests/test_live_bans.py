"""The ban list, its commands, filter and case files, and labels corrected as streams."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import itertools
import time
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from botwatch.operators import ban_filter, case_files
from botwatch.operators.ban_table import ROW, BanTable
from botwatch.schemas import ARCHIVE_ROW, DETECTION_LOG
from botwatch.session import run_dir
from botwatch.sources import tables
from botwatch.streaming import ban_feed, clock, corrections, sinks

import compare
import helpers

UTC = dt.timezone.utc


def listed(table: BanTable) -> set[str]:
    return {row.ip for row in table.read().collect()}


def changes(spark, put=(), remove=()):
    now = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(ip, now, now) for ip in put] + [(ip, None, None) for ip in remove], ROW)


def test_ban_table_writes_only_changed_buckets(spark):
    table = BanTable(spark, run_dir(spark, "bans"), buckets=32)
    everyone = {f"10.0.0.{i}" for i in range(200)}
    assert listed(table) == set()
    assert table.update(changes(spark, put=everyone), 0) == 32
    assert table.update(changes(spark, put=["new"], remove=["10.0.0.1"]), 1) <= 2
    assert listed(table) == everyone - {"10.0.0.1"} | {"new"}
    # Doing an update again starts from the list before it.
    table.update(changes(spark, remove=["10.0.0.2"]), 1)
    assert listed(table) == everyone - {"10.0.0.2"}


def test_stopped_update_leaves_the_old_list(spark):
    root = run_dir(spark, "bans")
    table = BanTable(spark, root, buckets=4)
    table.update(changes(spark, put=["a", "b"]), 0)
    broken = changes(spark, put=["c"]).withColumn("banned_from", F.raise_error(F.lit("stopped")).cast("timestamp"))
    with pytest.raises(Exception, match="stopped"):
        table.update(broken, 1)
    assert listed(BanTable(spark, root, buckets=4)) == {"a", "b"}
    for version in range(2, 7):
        table.update(changes(spark, put=[f"v{version}"]), version)
    assert listed(table) == {"a", "b", "v2", "v3", "v4", "v5", "v6"}


def test_address_is_released_without_traffic(spark):
    """A short ban ends by the clock, though nothing more arrives."""
    root = run_dir(spark, "feed")
    spark.range(1).select(F.lit("a").alias("ip"), F.current_timestamp().alias("detection_time")).write.parquet(f"{root}/log")
    table = BanTable(spark, f"{root}/bans", buckets=4)
    log = spark.readStream.schema(helpers.DETECTION_SCHEMA).parquet(f"{root}/log")
    query = ban_feed.start_ban_feed(log, table, f"{root}/commands", f"{root}/checkpoint", ban_seconds=20,
                                    trigger={"processingTime": "1 second"})
    seen = []
    try:
        deadline = time.time() + 90
        while "unblock" not in seen and time.time() < deadline:
            seen = [row.command for row in ban_feed.read_commands(spark, f"{root}/commands").orderBy("command").collect()]
            if seen == ["block"] and not listed(table):
                time.sleep(0.5)
            elif seen == ["block"]:
                assert listed(table) == {"a"}
            time.sleep(0.5)
    finally:
        query.stop()
    assert seen == ["block", "unblock"]
    assert listed(table) == set()


@pytest.mark.parametrize("order", list(itertools.permutations([(0, 900), (500,), (3000,)]))[:3])
def test_commands_do_not_depend_on_the_order_of_detections(spark, order):
    """The second delivery joins the two bans of the first, whenever it comes."""
    root = run_dir(spark, "feed")
    for delivery in order:
        helpers.detections(spark, [("a", t) for t in delivery]).write.mode("append").parquet(f"{root}/log")
        log = spark.readStream.schema(helpers.DETECTION_SCHEMA).parquet(f"{root}/log")
        sinks.run(ban_feed.start_ban_feed(log, BanTable(spark, f"{root}/bans"), f"{root}/commands", f"{root}/checkpoint",
                                          settle_seconds=10 ** 10))
    got = sorted((helpers.seconds(r.command_time), r.command) for r in ban_feed.read_commands(spark, f"{root}/commands").collect())
    assert got == [(0, "block"), (1500, "unblock"), (3000, "block"), (3600, "unblock")]


def test_filter_can_be_read_without_spark(spark, tmp_path):
    """A gatekeeper needs only the lines of the filter and two standard hashes."""
    banned = [f"192.0.2.{i}" for i in range(150)] + ["2001:DB8::1", " 192.0.2.1", "ключ"]
    path = str(tmp_path / "filter")
    addresses = spark.createDataFrame([(ip,) for ip in banned], "ip string")
    ban_filter.write_filter(ban_filter.build_filter(addresses), path)
    parts = [part.read_text() for part in sorted(Path(path).glob("part-*"))]
    shards = {int(shard): base64.b64decode(bits) for line in "".join(parts).splitlines() for _, shard, bits in [line.split(" ")]}

    def is_blocked(ip: str) -> bool:
        bits = shards[zlib.crc32(ip.encode()) % len(shards)]
        digest = hashlib.sha256(ip.encode()).digest()
        places = [int.from_bytes(digest[i:i + 4], "big") % (8 * len(bits)) for i in range(0, 32, 4)]
        return all(bits[p // 8] >> p % 8 & 1 for p in places)

    assert sum(map(len, parts)) <= 2 * len(banned) + 1024
    others = [f"10.0.{i // 250}.{i % 250}" for i in range(3000)]
    asked = spark.createDataFrame([(ip,) for ip in [*banned, *others, None]], "ip string")
    answers = {row.ip: row.is_blocked for row in ban_filter.blocked(asked, ban_filter.read_filter(spark, path)).collect()}
    assert answers.pop(None) is False
    assert answers == {ip: is_blocked(ip) for ip in [*banned, *others]}
    assert all(answers[ip] for ip in banned)
    assert sum(answers[ip] for ip in others) <= len(others) / 100 + 3


def test_filter_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(ban_filter, "SHARD_ADDRESSES", 20)
    banned = spark.range(100).select(F.concat(F.lit("a"), "id").alias("ip"))
    shards = ban_filter.build_filter(banned)
    assert shards.count() == 5
    assert ban_filter.blocked(banned, shards).where("is_blocked").count() == 100


def test_one_address_is_found_in_few_row_groups(spark, data_dir, tmp_path):
    path = str(tmp_path / "archive")
    case_files.write_by_address(tables.click_archive(spark, f"{data_dir}/sf0.1"), path, row_group_bytes=50_000)
    ip, total, hit = "10.0.200.79", 0, 0
    for file in Path(path).glob("event_date=*/*.parquet"):
        groups = pq.ParquetFile(file).metadata
        place = groups.schema.to_arrow_schema().names.index("ip")
        for i in range(groups.num_row_groups):
            total += 1
            values = groups.row_group(i).column(place).statistics
            hit += values.min <= ip <= values.max
    assert total >= 20 and hit < total / 10
    kept = case_files.read_by_address(spark, path).where(F.col("ip") == ip)
    assert kept.count() == tables.click_archive(spark, f"{data_dir}/sf0.1").where(F.col("ip") == ip).count() > 0


@pytest.mark.parametrize("first", ["both", "archive", "detections"])
def test_corrections_do_not_depend_on_which_stream_runs_ahead(spark, first):
    root = run_dir(spark, "corrections")
    t0, ban = helpers.T0, dt.datetime.fromtimestamp(helpers.T0 + 590, UTC)
    archive = spark.createDataFrame(
        [("early", "click", "a", False, t0 + 589, 1), ("start", "click", "a", False, t0 + 590, 1),
         ("next slot", "click", "a", None, t0 + 1100, 1), ("end", "click", "a", True, t0 + 1190, 1),
         ("right", "click", "a", True, t0 + 700, 1), ("other", "view", "A", True, t0 + 700, 1),
         ("no ip", None, None, None, t0 + 700, None), ("no time", None, "a", True, None, None)], ARCHIVE_ROW)
    log = spark.createDataFrame([("a", None, None, 21, ban, batch) for batch in range(3)], DETECTION_LOG)
    folders = {"archive": archive, "detections": log}
    for name, rows in folders.items():
        rows.where(F.lit(False)).coalesce(1).write.parquet(f"{root}/{name}")
    clock.record_tick(spark, f"{root}/ticks", F.timestamp_seconds(F.lit(0)))
    steps = [list(folders), []] if first == "both" else [[first], [n for n in folders if n != first], []]
    for step in steps:
        for name in step:
            folders[name].write.mode("append").parquet(f"{root}/{name}")
        if not step:
            clock.record_tick(spark, f"{root}/ticks")
        sinks.run(corrections.start_corrections(
            tables.stream_folder(spark, f"{root}/archive", "click_archive"),
            tables.stream_folder(spark, f"{root}/detections", "detection_log"), clock.recorded_clock(spark, f"{root}/ticks"),
            f"{root}/found", f"{root}/checkpoint"))
    written = sinks.read_sink(spark, f"{root}/found", corrections.CORRECTION)
    assert sorted((r.id, r.is_bot) for r in written.collect()) == [
        ("end", False), ("next slot", True), ("no ip", False), ("no time", False), ("other", False), ("start", True)]
    fixed = {r.id: r.is_bot for r in corrections.corrected(archive, written).collect()}
    assert fixed == {"early": False, "start": True, "next slot": True, "end": False, "right": True, "other": False,
                     "no ip": False, "no time": False}
    assert compare.spark_rows(corrections.corrected(archive, written).drop("is_bot")) == compare.spark_rows(archive.drop("is_bot"))
