"""Property tests: random inputs against plain-Python brute force.

Small time buckets are used so that episodes, pairs and joins cross
bucket edges often.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botwatch.operators import activity, bans, labels, windows
from botwatch.settings import DetectionRule

from helpers import T0, detections, events, seconds

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
IPS = st.sampled_from(["A", "B", "a", " A"])
DETECTIONS = st.lists(st.tuples(IPS, st.integers(0, 4000)), min_size=1, max_size=40)
EVENTS = st.lists(st.tuples(IPS, st.integers(0, 400), st.one_of(st.none(), st.integers(1, 4)),
                            st.sampled_from(["click", "view", None, "Click"])),
                  min_size=1, max_size=60)


def merge(times: list[int], ban: int) -> list[tuple[int, int, int]]:
    out: list[list[int]] = []
    for t in sorted(set(times)):
        if out and t <= out[-1][1]:
            out[-1][1] = t + ban
            out[-1][2] += 1
        else:
            out.append([t, t + ban, 1])
    return [tuple(e) for e in out]


def brute_episodes(rows, ban=600):
    by_ip: dict[str, list[int]] = {}
    for ip, t in rows:
        by_ip.setdefault(ip, []).append(t)
    return sorted((ip, *e) for ip, ts in by_ip.items() for e in merge(ts, ban))


@SETTINGS
@given(rows=DETECTIONS)
def test_episodes_match_brute_force(spark, rows):
    got = sorted((r.ip, seconds(r.ban_start), seconds(r.ban_end), r.detections)
                 for r in bans.ban_episodes(detections(spark, rows), 600, 300).collect())
    assert got == brute_episodes(rows)


@SETTINGS
@given(rows=DETECTIONS, probes=EVENTS)
def test_labels_keep_rows_and_match_brute_force(spark, rows, probes):
    eps = brute_episodes(rows)
    flagged = labels.flag_banned(events(spark, probes), bans.ban_episodes(detections(spark, rows)),
                                 "banned", bucket_seconds=60).collect()
    assert len(flagged) == len(probes)
    expected = Counter((ip, t, any(e[0] == ip and e[1] <= t < e[2] for e in eps))
                       for ip, t, _, _ in probes)
    assert Counter((r.ip, r.event_seconds - T0, r.banned) for r in flagged) == expected


def brute_pairs(rows):
    by_ip: dict[str, list[tuple[int, int]]] = {}
    for ip, t, c, _ in rows:
        if c is not None:
            by_ip.setdefault(ip, []).append((t, c))
    out: Counter = Counter()
    for ip, seq in by_ip.items():
        seq.sort()
        for (t1, c1), (t2, c2) in zip(seq, seq[1:]):
            out[(ip, c1, c2, t1, t2)] += 1
    return out


@SETTINGS
@given(rows=EVENTS)
def test_transitions_match_brute_force(spark, rows):
    pairs = activity.consecutive_pairs(events(spark, rows), bucket_seconds=50).collect()
    got: Counter = Counter()
    for r in pairs:
        got[(r.ip, r.from_category, r.to_category)] += r.transitions
    expected: Counter = Counter()
    for (ip, c1, c2, _, _), n in brute_pairs(rows).items():
        expected[(ip, c1, c2)] += n
    assert got == expected


@SETTINGS
@given(rows=EVENTS)
def test_windowed_transitions_match_brute_force(spark, rows):
    cells = activity.category_cells(events(spark, rows))
    got = Counter({(r.ip, seconds(r.window_start), r.from_category, r.to_category): r.transitions
                   for r in activity.windowed_transitions(cells, 60, 20).collect()})
    expected: Counter = Counter()
    by_ip: dict[str, list[tuple[int, int]]] = {}
    for ip, t, c, _ in rows:
        if c is not None:
            by_ip.setdefault(ip, []).append((t, c))
    for ip, seq in by_ip.items():
        starts = {s for t, _ in seq for s in range(t - t % 20 - 40, t + 1, 20) if s <= t < s + 60}
        for s in starts:
            inside = sorted(x for x in seq if s <= x[0] < s + 60)
            for (_, c1), (_, c2) in zip(inside, inside[1:]):
                expected[(ip, s, c1, c2)] += 1
    assert got == expected


@SETTINGS
@given(rows=EVENTS, window=st.sampled_from([(10, 5), (7, 3), (10, 10), (60, 20), (5, 10)]))
def test_window_counts_match_brute_force(spark, rows, window):
    size, slide = window
    got = {(r.ip, seconds(r.window_start)): r.events_count
           for r in windows.request_counts(events(spark, rows), DetectionRule(size, slide)).collect()}
    expected: Counter = Counter()
    present = set()
    for ip, t, _, ty in rows:
        # Window starts are multiples of the slide (T0 is one) with s <= t < s + size.
        for s in range(t - t % slide, t - size, -slide):
            if s <= t < s + size:
                present.add((ip, s))
                expected[(ip, s)] += ty is not None
    assert got == {k: expected[k] for k in present}


@SETTINGS
@given(rows=EVENTS, limit=st.integers(0, 5))
def test_higher_limit_never_adds_detections(spark, rows, limit):
    ev = events(spark, rows)
    low = {(r.ip, r.window_start) for r in windows.detect_bots(ev, DetectionRule(10, limit=limit)).collect()}
    high = {(r.ip, r.window_start) for r in
            windows.detect_bots(ev, DetectionRule(10, limit=limit + 1)).collect()}
    assert high <= low


# Field values of every JSON type, including ones the rule rejects.
JSON_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-2 ** 63, 2 ** 63 - 1),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=1))
RECORDS = st.dictionaries(
    st.sampled_from(["unix_time", "ip", "category_id", "type", "ua"]),
    st.one_of(JSON_VALUES, st.integers(0, 2 ** 40), st.text(max_size=12)), max_size=5)


def accepted_by_rule(record: dict) -> bool:
    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)
    t, ip = record.get("unix_time"), record.get("ip")
    cat, typ = record.get("category_id"), record.get("type")
    return (is_int(t) and 0 <= t <= 253402300799 and isinstance(ip, str)
            and (cat is None or (is_int(cat) and -2 ** 31 <= cat < 2 ** 31))
            and (typ is None or isinstance(typ, str)))


@SETTINGS
@given(records=st.lists(RECORDS, min_size=1, max_size=25), spaced=st.booleans())
def test_decoder_follows_the_acceptance_rule(spark, records, spaced):
    import json

    from pyspark.sql import functions as F

    from botwatch.operators import decode
    from botwatch.schemas import SPOOL_LINE

    texts = [json.dumps(r, ensure_ascii=False, separators=None if spaced else (",", ":"))
             for r in records]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], SPOOL_LINE)
    got = {r.line_no: r for r in decode.spool_clicks(lines).select(
        "line_no", F.unix_seconds("event_time").alias("t"), "category_id", "ip",
        "event_type").collect()}
    for i, record in enumerate(records):
        if accepted_by_rule(record):
            row = got[i]
            assert (row.t, row.category_id, row.ip, row.event_type) == (
                record["unix_time"], record.get("category_id"), record["ip"], record.get("type"))
        else:
            assert i not in got, texts[i]


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(IPS, st.integers(0, 3000)), min_size=2, max_size=30),
       parts=st.integers(1, 3))
def test_stream_episodes_match_batch_episodes(spark, rows, parts):
    import datetime as dt

    from botwatch.session import run_dir
    from botwatch.streaming import bans as stream_bans
    from botwatch.streaming import sinks

    rows = sorted(rows, key=lambda r: r[1])
    root = run_dir(spark, "episodes-property")
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    size = -(-len(rows) // parts)
    for k in range(0, len(rows), size):
        data = [(ip, base + dt.timedelta(seconds=t)) for ip, t in rows[k:k + size]]
        spark.createDataFrame(data, "ip string, detection_time timestamp").write.mode(
            "append").parquet(f"{root}/in")
        stream = spark.readStream.schema("ip string, detection_time timestamp").parquet(f"{root}/in")
        sinks.use_rocksdb_state(spark)
        closed = stream_bans.closed_episodes(stream, 600, 600)
        sinks.run(sinks.start(closed, sinks.batch_sink(f"{root}/out"), f"{root}/ck", "append"))
    written = sinks.read_sink(spark, f"{root}/out", stream_bans.EPISODE_TABLE)
    got = sorted((r.ip, seconds(r.ban_start), seconds(r.ban_end), r.detections)
                 for r in written.collect())
    # In time order nothing is late; an episode is final once the watermark,
    # the newest detection less 600 s, reaches its end.
    watermark = max(t for _, t in rows) - 600
    assert got == [e for e in brute_episodes(rows) if e[2] <= watermark]
