"""Streaming ban episodes and releases, kept as per-address state.

Each address's open episodes live in state; a detection extends an open
episode when it starts at or before the episode's end (touching bans
merge), and otherwise opens a new one.  An event-time timeout fires when
the watermark reaches the earliest open episode end; episodes that end at
or before the watermark are then final, emitted once, and dropped from
state.  Exact repeats of a detection are recognised while they can still
arrive on time (at or after the watermark), so state holds only the last
lateness' worth of detection times.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from botwatch.settings import BAN_SECONDS

EPISODE_OUTPUT = ("ip string, ban_start timestamp, ban_end timestamp, "
                  "last_detection timestamp, detections long")
# The episode table as a micro-batch sink stores it.
EPISODE_TABLE = EPISODE_OUTPUT + ", batch_id long"
# What the state function emits: times as epoch microseconds, so no value
# passes through a time zone on its way in or out of Python.
EPISODE_MICROS = ("ip string, ban_start_us long, ban_end_us long, last_detection_us long, "
                  "detections long")
EPISODE_STATE = ("starts array<long>, lasts array<long>, counts array<long>, "
                 "recent array<long>")


def _merge(intervals: list[list[int]], ban_us: int) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, last, count in sorted(intervals):
        if merged and start <= merged[-1][1] + ban_us:
            merged[-1][1] = max(merged[-1][1], last)
            merged[-1][2] += count
        else:
            merged.append([start, last, count])
    return merged


def episode_tracker(ban_seconds: int = BAN_SECONDS):
    """The per-address state function for ``applyInPandasWithState``."""
    ban_us = ban_seconds * 1_000_000

    def track(key, frames, state):
        watermark_ms = state.getCurrentWatermarkMs()
        watermark_us = watermark_ms * 1000
        if state.exists:
            starts, lasts, counts, recent = state.get
            episodes = [list(e) for e in zip(starts, lasts, counts)]
            seen = set(recent)
        else:
            episodes, seen = [], set()
        if not state.hasTimedOut:
            new: set[int] = set()
            for frame in frames:
                new.update(int(d) for d in frame["d_us"])
            new = {d for d in new if d not in seen and d >= watermark_us}
            seen |= new
            episodes = _merge(episodes + [[d, d, 1] for d in new], ban_us)
        closed = [e for e in episodes if e[1] + ban_us <= watermark_us]
        still_open = [e for e in episodes if e[1] + ban_us > watermark_us]
        if still_open:
            seen = {d for d in seen if d >= watermark_us}
            state.update(([e[0] for e in still_open], [e[1] for e in still_open],
                          [e[2] for e in still_open], sorted(seen)))
            next_end_ms = -(-(min(e[1] for e in still_open) + ban_us) // 1000)
            state.setTimeoutTimestamp(max(next_end_ms - 1, watermark_ms))
        else:
            state.remove()
        if closed:
            yield pd.DataFrame({
                "ip": [key[0]] * len(closed),
                "ban_start_us": [e[0] for e in closed],
                "ban_end_us": [e[1] + ban_us for e in closed],
                "last_detection_us": [e[1] for e in closed],
                "detections": [e[2] for e in closed],
            })

    return track


def closed_episodes(detections: DataFrame, ban_seconds: int = BAN_SECONDS,
                    lateness_seconds: int = 600) -> DataFrame:
    """Episodes emitted once the watermark passes their end.

    ``detections`` is a stream of ``ip, detection_time``.  Output:
    ``ip, ban_start, ban_end, last_detection, detections``.
    """
    # Ship this module's functions by value, so executors run the state
    # function without the package being installed on them.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = (detections.where(F.col("ip").isNotNull() & F.col("detection_time").isNotNull())
            .select("ip", "detection_time", F.unix_micros("detection_time").alias("d_us"))
            .withWatermark("detection_time", f"{lateness_seconds} seconds"))
    closed = rows.groupBy("ip").applyInPandasWithState(
        episode_tracker(ban_seconds), EPISODE_MICROS, EPISODE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    return closed.select("ip", F.timestamp_micros("ban_start_us").alias("ban_start"),
                         F.timestamp_micros("ban_end_us").alias("ban_end"),
                         F.timestamp_micros("last_detection_us").alias("last_detection"),
                         "detections")
