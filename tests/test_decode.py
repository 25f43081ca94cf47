"""Decoding wire records: accepted clicks, rejects, and the JSON-lines round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from botwatch.operators import archive, decode
from botwatch.schemas import SPOOL_LINE, TOPIC_RECORD

# Made-up wire records for the test, each with the outcome it must get.
GOOD = '{"ip": "198.51.100.23", "type": "view", "unix_time": 1704103384, "category_id": 42}'
CASES = [
    (GOOD, True),
    ('{"type":"view","ip":"10.0.0.1","unix_time":1,"ua":"x","category_id":7}', True),
    ('{"unix_time": 5, "ip": "10.0.0.1", "type": "click"}', True),
    ('{"unix_time": 5, "ip": "10.0.0.1", "category_id": null, "type": null}', True),
    ('  {"unix_time": 5, "ip": " 10.0.0.1 "}  ', True),
    ('{"unix_time": 5, "ip": "10.0.0.1", "category_id": "x"}', False),
    ('{"unix_time": "1", "ip": "10.0.0.1"}', False),
    ('{"unix_time": 1.5, "ip": "10.0.0.1"}', False),
    ('{"unix_time": 5, "ip": "10.0.0.1", "category_id": 3000000000}', False),
    ('{"unix_time": 5, "ip": "10.0.0.1", "type": 3}', False),
    ('{"unix_time": 9223372036854775807, "ip": "10.0.0.1"}', False),
    ('{"unix_time": 253402300800, "ip": "10.0.0.1"}', False),
    ('{"unix_time": -1, "ip": "10.0.0.1"}', False),
    ('{"unix_time": 5, "ip": null}', False),
    ('{"unix_time": 5, "ip": 42}', False),
    ('{"unix_time": 5}', False),
    ('{"ip": "10.0.0.1"}', False),
    ('{"unix_time": 5, "ip": "10.0.0.1"', False),
    ('xx{"unix_time": 5, "ip": "10.0.0.1"}', False),
    ('﻿{"unix_time": 5, "ip": "10.0.0.1"}', False),
    (GOOD + GOOD, False),
    (GOOD + " x}", False),
    (GOOD + ",}", False),
    (GOOD + '] {}', False),
    (GOOD + ',"end":{}', False),
    ("null", False),
    ("[]", False),
    ('[{"unix_time": 5, "ip": "10.0.0.1"}]', False),
    ("", False),
    (None, False),
]


def topic_frame(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "t", 0, i,
             dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_sample_record_keeps_seconds(spark):
    row = decode.topic_clicks(topic_frame(spark, [GOOD])).collect()[0]
    assert (row.ip, row.category_id, row.event_type) == ("198.51.100.23", 42, "view")
    assert row.event_time.replace(tzinfo=dt.timezone.utc) == dt.datetime(
        2024, 1, 1, 10, 3, 4, tzinfo=dt.timezone.utc)


def test_accept_and_reject_split_every_record(spark):
    topic = topic_frame(spark, [p for p, _ in CASES])
    accepted = {r.offset for r in decode.topic_clicks(topic).collect()}
    rejected = {r.offset: r for r in decode.topic_rejects(topic).collect()}
    assert accepted == {i for i, (_, ok) in enumerate(CASES) if ok}
    assert set(rejected) == {i for i, (_, ok) in enumerate(CASES) if not ok}
    for i, row in rejected.items():
        assert row.value_text == CASES[i][0]
        assert row.reason


def test_text_is_kept_exactly(spark):
    payload = '{"unix_time": 5, "ip": " FE80::1 ", "type": " Clíck"}'
    row = decode.topic_clicks(topic_frame(spark, [payload])).collect()[0]
    assert (row.ip, row.event_type) == (" FE80::1 ", " Clíck")


def test_identical_payloads_decode_identically(spark):
    rows = decode.topic_clicks(topic_frame(spark, [GOOD, GOOD, GOOD])).drop("offset").collect()
    assert len(rows) == 3 and len(set(rows)) == 1


def test_spool_lines_drop_one_carriage_return(spark):
    lines = spark.createDataFrame([
        ("f", 1, GOOD + "\r"),
        ("f", 2, GOOD + "\r\r"),
        ("f", 3, ""),
        ("f", 4, "﻿" + GOOD),
    ], SPOOL_LINE)
    # After one carriage return is removed, a second one is JSON white space.
    assert sorted(r.line_no for r in decode.spool_clicks(lines).collect()) == [1, 2]
    rejects = {r.line_no: r.value for r in decode.spool_rejects(lines).collect()}
    assert rejects == {3: "", 4: "﻿" + GOOD}


@pytest.mark.parametrize("keep_nulls", [True, False])
def test_wire_round_trip(spark, keep_nulls):
    # Made-up archive rows with blanks, case and non-ASCII letters.
    rows = [("a", "click", " 10.0.0.1", False, 1, 1000),
            ("b", None, "FE80::A", True, 2, None),
            ("c", "Vïew", "10.0.0.2 ", False, 3, -5),
            ("d", "click", "10.0.0.1", False, 1, 1000)]
    arc = spark.createDataFrame(rows, "id string, type string, ip string, is_bot boolean, "
                                      "time bigint, category_id int")
    wire = archive.wire_records(arc, keep_nulls).select(F.col("value"))
    lines = wire.select(F.lit("f").alias("file_path"), F.lit(1).cast("bigint").alias("line_no"),
                        "value")
    back = decode.spool_clicks(lines).select(
        F.unix_seconds("event_time").alias("t"), "category_id", "ip", "event_type")
    assert sorted(back.collect()) == sorted((t, c, ip, ty) for _, ty, ip, _, t, c in rows)


def test_spool_folder_lines_keep_their_bytes(spark, tmp_path):
    from botwatch.sources import spool
    folder = tmp_path / "spool"
    folder.mkdir()
    # Made-up spool files: one with Windows line ends and a byte-order mark,
    # one with a blank line and no final line feed.
    (folder / "a.log").write_bytes(b"\xef\xbb\xbf" + GOOD.encode() + b"\r\n" + GOOD.encode() + b"\r\n")
    (folder / "b.log").write_bytes(GOOD.encode() + b"\n\n" + b"tail")
    lines = spool.read_spool(spark, str(folder)).collect()
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.value) for r in lines)
    assert got == [("a.log", 1, "﻿" + GOOD + "\r"), ("a.log", 2, GOOD + "\r"),
                   ("b.log", 1, GOOD), ("b.log", 2, ""), ("b.log", 3, "tail")]
    accepted = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no)
                      for r in decode.spool_clicks(spool.read_spool(spark, str(folder))).collect())
    assert accepted == [("a.log", 2), ("b.log", 1)]
