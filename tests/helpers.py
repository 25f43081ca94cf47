"""Small builders for hand-made test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# 2024-01-01 00:00:00 UTC; hand-made event times are seconds after it.
T0 = 1704067200

EVENT_SCHEMA = "ip string, event_seconds bigint, category_id int, event_type string"
DETECTION_SCHEMA = "ip string, detection_time timestamp"


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Events from ``(ip, seconds after T0, category, type)`` tuples."""
    return spark.createDataFrame([(ip, T0 + t, c, e) for ip, t, c, e in rows], EVENT_SCHEMA)


def detections(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Detections from ``(ip, seconds after T0)`` tuples."""
    import datetime as dt
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(ip, base + dt.timedelta(seconds=t)) for ip, t in rows],
                                 DETECTION_SCHEMA)


def seconds(ts) -> float:
    """A timestamp (aware or UTC-naive) as seconds after T0."""
    import datetime as dt
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.timestamp() - T0


def most_tasks(spark: SparkSession, job) -> int:
    """Runs ``job()`` and returns the number of tasks of its widest stage."""
    import uuid
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, group)
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {stage for found in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(found).stageIds}
    return max(tracker.getStageInfo(stage).numTasks for stage in stages)


def many_events(spark: SparkSession) -> DataFrame:
    """1,300,000 clicks of 100 addresses over 13,000 seconds, one a second each."""
    return spark.range(1_300_000, numPartitions=2).selectExpr(
        "cast(id % 100 AS string) AS ip", f"{T0} + id div 100 AS event_seconds", "1 AS category_id", "'click' AS event_type")
