"""Commands that tell gatekeepers when to block and unblock an address.

Each address's bans are kept as state.  A detection opens a ban or makes it
longer; a timer on the wall clock ends it, so an address is released on
time though no further record arrives.  Bans stay in state for a while
after their end.  A detection that arrives late may still lengthen or join
them, and commands already sent for the old times are then withdrawn.  What
counts in the end is the same in whatever order detections arrive.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from botwatch.operators.ban_table import BanTable
from botwatch.settings import BAN_SECONDS
from botwatch.streaming import sinks

IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

BANS = "starts array<bigint>, ends array<bigint>, seen bigint"
# ``change`` is 1 for a new command and -1 for a withdrawn one.  A row without
# a command tells the ban list how the address stands.
OUTPUT = "ip string, command string, command_us bigint, change int, from_us bigint, until_us bigint"
COMMAND = "ip string, command string, command_time timestamp, change int, batch_id bigint"


def merged(bans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Bans (start, end) that overlap or touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(bans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def due(bans: list[tuple[int, int]], now: int) -> set[tuple[str, int]]:
    """The commands that these bans call for up to ``now``."""
    return {("block", start) for start, _ in bans} | {("unblock", end) for _, end in bans if end <= now}


def make_ban_keeper(ban_us: int, settle_us: int) -> StatefulProcessor:
    """The state of one address, with all times in microseconds after the epoch."""
    class BanKeeper(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.state = handle.getValueState("bans", BANS)

        def _step(self, ip, detections, now):
            starts, ends, seen = self.state.get() if self.state.exists() else ([], [], 0)
            before = list(zip(starts, ends))
            after = merged(before + [(d, d + ban_us) for d in detections])
            told, calls = due(before, seen), due(after, now)
            for change, commands in ((-1, told - calls), (1, calls - told)):
                for command, moment in sorted(commands, key=lambda c: c[1]):
                    yield Row(ip=ip, command=command, command_us=moment, change=change, from_us=None, until_us=None)
            start, end = next((ban for ban in after if now < ban[1]), (None, None))
            yield Row(ip=ip, command=None, command_us=None, change=None, from_us=start, until_us=end)
            # A ban can change until detections as late as ``settle_us`` are in.
            kept = [ban for ban in after if ban[1] + settle_us > now]
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            if kept:
                self.state.update(([s for s, _ in kept], [e for _, e in kept], now))
                wake = min(end if end > now else end + settle_us for _, end in kept)
                self.handle.registerTimer(-(-wake // 1000))
            else:
                self.state.clear()

        def handleInputRows(self, key, rows, timerValues):
            now = timerValues.getCurrentProcessingTimeInMs() * 1000
            yield from self._step(key[0], [row.detection_us for row in rows], now)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            yield from self._step(key[0], [], timerValues.getCurrentProcessingTimeInMs() * 1000)

        def close(self):
            pass
    return BanKeeper()


def start_ban_feed(detections: DataFrame, table: BanTable, commands: str, checkpoint: str,
                   ban_seconds: int = BAN_SECONDS, settle_seconds: int = 600, trigger: dict | None = None):
    """Write commands and keep the ban list from a stream of ``ip, detection_time``.

    A retried micro-batch writes its commands and its version of the list
    again.  Without a ``trigger``, the query ends when it has read what is
    there, and bans still open are ended by a later run.
    """
    spark = detections.sparkSession
    # Ship this module's code by value, so that executors run it without the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sinks.use_rocksdb_state(spark)
    keeper = make_ban_keeper(ban_seconds * 1_000_000, settle_seconds * 1_000_000)
    steps = (detections.where(F.col("ip").isNotNull() & F.col("detection_time").isNotNull())
             .select("ip", F.unix_micros("detection_time").alias("detection_us")).groupBy("ip")
             .transformWithState(keeper, OUTPUT, "Append", "ProcessingTime"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sent = batch.where(F.col("command").isNotNull()).select(
                "ip", "command", F.timestamp_micros("command_us").alias("command_time"), "change")
            sinks.write_batch(sent, commands, batch_id)
            listed = batch.where(F.col("command").isNull()).select(
                "ip", F.timestamp_micros("from_us").alias("banned_from"), F.timestamp_micros("until_us").alias("banned_until"))
            if not listed.isEmpty():
                table.update(listed, batch_id)
        finally:
            batch.unpersist()
    # Micro-batches without records let timers fire, and would keep a bounded run going for ever.
    with sinks.query_settings(spark, {IDLE_BATCHES: str(trigger is not None).lower()}):
        return sinks.start(steps, sink, checkpoint, "append", trigger)


def read_commands(spark: SparkSession, commands: str) -> DataFrame:
    """The commands that stand: ``ip, command, command_time``."""
    return (sinks.read_sink(spark, commands, COMMAND).groupBy("ip", "command", "command_time")
            .agg(F.sum("change").alias("_n")).where("_n > 0").drop("_n"))
