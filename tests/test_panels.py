"""Live panels are stored by hour, and a reader opens only the hours it asks for."""

from __future__ import annotations

import datetime as dt

from botwatch.session import run_dir
from botwatch.streaming import panels

CLICKS = "event_time timestamp, category_id int, ip string, event_type string"
START = dt.datetime(2024, 1, 1, 10, 59, 50, tzinfo=dt.timezone.utc)


def test_live_hours_hold_the_latest_counts(spark):
    folder = run_dir(spark, "panel_test")
    # Each step is a micro-batch; the second adds to windows of both hours.
    for step in ([("a", 0), ("a", 10), (None, 10)], [("a", 1), ("a", 11), ("b", 12)]):
        rows = [(START + dt.timedelta(seconds=at), 1, ip, "click") for ip, at in step]
        spark.createDataFrame(rows, CLICKS).write.mode("append").parquet(f"{folder}/clicks")
        panel = panels.request_counts(spark.readStream.schema(CLICKS).parquet(f"{folder}/clicks"))
        panels.start_panel(panel, f"{folder}/panel", f"{folder}/checkpoint", "window_start").awaitTermination()

    def counts(since=None):
        found = panels.read_panel(spark, f"{folder}/panel", panel.schema, ["ip", "window_start"], since)
        return found, {(r.ip, r.window_start.minute): r.events_count for r in found.collect()}

    late = {("a", 0): 2, (None, 0): 1, ("b", 0): 1}
    assert counts()[1] == {("a", 59): 2, **late}
    live, found = counts("2024-01-01T11:20:00")
    assert found == late
    filters = live._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1]
    assert f"{panels.HOUR}" in filters.split("]")[0] and ">=" in filters.split("]")[0]
