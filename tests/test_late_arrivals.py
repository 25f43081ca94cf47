"""Late arrivals against a plain loop over the records in delivery order."""

from __future__ import annotations

import datetime as dt
import random

from botwatch.operators import ingest

DECODED = "timestamp timestamp, partition int, offset bigint, ip string, event_time timestamp, accepted boolean"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_late_records_equal_a_loop(spark):
    pick = random.Random(5)
    # A third of the records share one send second; times within it differ by fractions or not at all.
    sent = [30 + pick.choice([0, 0.25, 0.5]) if pick.random() < 0.33 else pick.randint(0, 60) for _ in range(1500)]
    rows = [(START + dt.timedelta(seconds=s), pick.randint(0, 2), i, pick.choice(["a", None]),
             START + dt.timedelta(seconds=int(s) * 20 + pick.randint(-900, 300)), pick.random() < 0.95)
            for i, s in enumerate(sent)]
    want, newest = {}, None
    for _, partition, offset, _, event, accepted in sorted(rows, key=lambda r: r[:3]):
        if accepted:
            if newest is not None and (newest - event).total_seconds() > 600:
                want[partition, offset] = int((newest - event).total_seconds())
            newest = max(newest or event, event)
    found = ingest.late_arrivals(spark.createDataFrame(rows, DECODED)).collect()
    assert want and len(found) == len(want)
    assert {(r.partition, r.offset): r.lag_seconds for r in found} == want


def test_no_records_are_late_in_an_empty_topic(spark):
    assert ingest.late_arrivals(spark.createDataFrame([], DECODED)).count() == 0
