"""The ban list: detections become bans that expire, merge and are released.

A detection at time ``d`` bans its exact address string over
``[d, d + ban)``.  Bans of one address that overlap or touch merge into an
episode.  The live store keeps one row per address with its latest
detection; here the store is derived from the append-only detection log,
so every question about bans ("who is banned at T", "when was X
released") is a query over the log.

Episode merging is a gaps-and-islands computation.  It runs in two levels
so that one address holding a large share of the log (a crawler detected
every window) never lands in a single task: islands are first found per
address and time bucket, then the few islands per address are merged
across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import MICROS, floor_ts, micros, plus_seconds
from botwatch.settings import BAN_SECONDS

EPISODE_COLUMNS = ["ip", "ban_start", "ban_end", "detections"]


def detections_of(log: DataFrame, time_col: str = "detection_time") -> DataFrame:
    """``ip, detection_time`` of log rows that have both."""
    return (log.where(F.col("ip").isNotNull() & F.col(time_col).isNotNull())
            .select("ip", F.col(time_col).alias("detection_time")))


def compact_log(log: DataFrame) -> DataFrame:
    """One row per address and window, absorbing retries and re-emissions.

    Output: ``ip, window_start, window_end, events_count, first_detection,
    last_detection, emissions, last_batch``.
    """
    keys = ["ip", "window_start", "window_end"]
    cond = F.col("ip").isNotNull() & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    return log.where(cond).groupBy(*keys).agg(
        F.max("events_count").alias("events_count"),
        F.min("detection_time").alias("first_detection"),
        F.max("detection_time").alias("last_detection"),
        F.count(F.lit(1)).alias("emissions"),
        F.max("batch_id").alias("last_batch"))


def latest_detections(detections: DataFrame, as_of, since=None) -> DataFrame:
    """Each address's latest detection at or before ``as_of`` (after ``since``)."""
    cond = F.col("detection_time") <= as_of
    if since is not None:
        cond = cond & (F.col("detection_time") > since)
    return detections.where(cond).groupBy("ip").agg(F.max("detection_time").alias("detection_time"))


def active_bans(detections: DataFrame, as_of, ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Bans in force at ``as_of``: ``ip, detection_time, expires_at``.

    Only detections in ``(as_of - ban, as_of]`` can keep a ban alive, and
    an address's latest detection at or before ``as_of`` lies in that range
    exactly when it is banned, so the range filter is applied first and
    reaches the scan.
    """
    since = plus_seconds(as_of, -ban_seconds)
    return (latest_detections(detections, as_of, since)
            .withColumn("expires_at", plus_seconds("detection_time", ban_seconds)))


def released_ips(detections: DataFrame, as_of, ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Addresses detected before ``as_of`` whose ban has run out by then.

    Output: ``ip, detection_time, released_at``; with :func:`active_bans`
    it splits every address detected at or before ``as_of``.
    """
    latest = latest_detections(detections, as_of)
    released_at = plus_seconds("detection_time", ban_seconds)
    return (latest.where(released_at <= as_of)
            .select("ip", "detection_time", released_at.alias("released_at")))


def banned_ips(detections: DataFrame, as_of, ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Distinct addresses with a ban covering ``as_of``: one column, ``ip``."""
    since = plus_seconds(as_of, -ban_seconds)
    return (detections.where((F.col("detection_time") <= as_of) & (F.col("detection_time") > since))
            .select("ip").distinct())


def is_banned(detections: DataFrame, ip: str, as_of, ban_seconds: int = BAN_SECONDS) -> bool:
    """Whether the exact address ``ip`` is banned at ``as_of``.

    The address and the time range are filters that reach the scan, so
    one lookup reads only that address's recent detections.
    """
    since = plus_seconds(as_of, -ban_seconds)
    hits = detections.where((F.col("ip") == F.lit(ip)) & (F.col("detection_time") <= as_of)
                            & (F.col("detection_time") > since))
    return not hits.isEmpty()


def ban_episodes(detections: DataFrame, ban_seconds: int = BAN_SECONDS,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Merge bans into episodes: ``ip, ban_start, ban_end, detections``.

    ``detections`` counts distinct detection times in the episode; repeated
    log rows change nothing.
    """
    ban_us = ban_seconds * MICROS
    d = detections.select("ip", micros("detection_time").alias("d"))
    d = d.withColumn("bucket", F.floor(F.col("d") / (bucket_seconds * MICROS)))
    w1 = Window.partitionBy("ip", "bucket").orderBy("d")
    prev = F.lag("d").over(w1)
    marked = (d.withColumn("gap", F.when(prev.isNull() | (F.col("d") > prev + ban_us), 1).otherwise(0))
              .withColumn("new_value", F.when(prev.isNull() | (F.col("d") != prev), 1).otherwise(0)))
    marked = marked.withColumn("island", F.sum("gap").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = marked.groupBy("ip", "bucket", "island").agg(
        F.min("d").alias("s"), (F.max("d") + ban_us).alias("e"), F.sum("new_value").alias("n"))
    # Islands of one address never interleave across buckets, so sorted by
    # start they are also sorted by end: merge when the next one starts at
    # or before the previous end.
    w2 = Window.partitionBy("ip").orderBy("s")
    prev_end = F.lag("e").over(w2)
    merged = local.withColumn("gap", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    merged = merged.withColumn("episode", F.sum("gap").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (merged.groupBy("ip", "episode")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("detections"))
            .select("ip", F.timestamp_micros("s").alias("ban_start"),
                    F.timestamp_micros("e").alias("ban_end"),
                    F.col("detections").cast("bigint").alias("detections")))


def repeat_episodes(episodes: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Episodes that start at most ``within_seconds`` after the address's previous episode ended.

    Output: ``ip, ban_start, ban_end, previous_ban_end, gap_seconds``.  An
    address has at most one episode per ban length of time, so ordering
    its episodes stays small even for the busiest address.
    """
    w = Window.partitionBy("ip").orderBy("ban_start")
    gap = (micros("ban_start") - micros("previous_ban_end")) / MICROS
    return (episodes.withColumn("previous_ban_end", F.lag("ban_end").over(w))
            .where(F.col("previous_ban_end").isNotNull())
            .withColumn("gap_seconds", gap.cast("double"))
            .where(F.col("gap_seconds") <= within_seconds)
            .select("ip", "ban_start", "ban_end", "previous_ban_end", "gap_seconds"))


def ban_time_per_ip(episodes: DataFrame) -> DataFrame:
    """Per address: episodes, total banned seconds and the span they cover."""
    length = (micros("ban_end") - micros("ban_start")) / MICROS
    return episodes.groupBy("ip").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(length).cast("double").alias("banned_seconds"),
        F.min("ban_start").alias("first_ban_start"),
        F.max("ban_end").alias("last_ban_end"))


def ban_timeline(detections: DataFrame, first_minute, minutes: int, step_seconds: int = 60,
                 ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Banned addresses and new detections at each step of a time grid.

    The grid is ``minutes`` points ``first_minute + k * step``.  A step ``m``
    counts an address when one of its bans covers ``m``; each detection is
    spread over the at most ``ban / step`` grid points it covers, and those
    pairs are de-duplicated by the aggregation.  Points without bans are
    kept with zero counts.  Detections that reach no step are left out by
    the scan.  Output: ``minute_start, banned_ips, new_detections``.
    """
    spark = detections.sparkSession
    step_us = step_seconds * MICROS
    start_us = micros(first_minute)
    grid = (spark.range(minutes).select((F.col("id") * step_us).alias("k"))
            .select(F.timestamp_micros(F.col("k") + start_us).alias("minute_start")))
    in_reach = ((F.col("detection_time") > F.timestamp_micros(start_us - ban_seconds * MICROS))
                & (F.col("detection_time") < F.timestamp_micros(start_us + minutes * step_us)))
    d = detections.where(in_reach).select("ip", micros("detection_time").alias("d"))
    first = F.col("d") + F.pmod(-F.col("d"), F.lit(step_us))
    end = F.col("d") + ban_seconds * MICROS - 1
    last = end - F.pmod(end, F.lit(step_us))
    points = F.when(first <= last, F.sequence(first, last, F.lit(step_us)))
    covered = (d.select("ip", F.explode(points).alias("m"))
               .groupBy("m").agg(F.count_distinct("ip").alias("banned_ips")))
    new = (d.groupBy((F.col("d") - F.pmod("d", F.lit(step_us))).alias("m"))
           .agg(F.count(F.lit(1)).alias("new_detections")))
    counts = (covered.join(new, "m", "full")
              .select(F.timestamp_micros("m").alias("minute_start"), "banned_ips", "new_detections"))
    return (grid.join(counts, "minute_start", "left")
            .select("minute_start",
                    F.coalesce("banned_ips", F.lit(0)).cast("bigint").alias("banned_ips"),
                    F.coalesce("new_detections", F.lit(0)).cast("bigint").alias("new_detections")))


def detection_delays(log: DataFrame, ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """How late detections were stamped after their window closed, per hour of window end."""
    delay = (micros("detection_time") - micros("window_end")) / MICROS
    rows = log.where(F.col("window_end").isNotNull() & F.col("detection_time").isNotNull())
    return (rows.withColumn("delay", delay)
            .groupBy(floor_ts("window_end", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("detections"),
                 F.count_if(F.col("delay") <= 0).alias("prompt"),
                 F.count_if(F.col("delay") > 0).alias("delayed"),
                 F.max("delay").cast("double").alias("max_delay_seconds"),
                 F.count_if(F.col("delay") >= ban_seconds).alias("late_bans")))


def store_bans_active(store: DataFrame, as_of, ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Rows of a ban-store dump still in force at ``as_of``: ``ip, detection_time, expires_at``."""
    expires = plus_seconds("detection_time", ban_seconds)
    return (store.where(F.col("detection_time").isNotNull() & (expires > as_of))
            .select("ip", "detection_time", expires.alias("expires_at")))


def upsert_bans(store: DataFrame, detections: DataFrame, ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """The store after an upsert: one row per address with its latest detection.

    A newer detection replaces the stored row and restarts the ban; no row
    is removed for having expired.  The result depends only on the two
    inputs, so applying the same log again gives the same store.
    """
    both = detections_of(store).unionByName(detections_of(detections))
    return (both.groupBy("ip").agg(F.max("detection_time").alias("detection_time"))
            .withColumn("expires_at", plus_seconds("detection_time", ban_seconds)))


def write_ban_store(store: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a ban store keyed by ``ip``: hash-partitioned and sorted by address.

    Overwrites ``path`` as a whole, so a repeated write leaves the same table.
    """
    n = partitions or store.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (store.repartition(int(n), "ip").sortWithinPartitions("ip")
     .write.mode("overwrite").parquet(path))


def reconcile_store(store: DataFrame, detections: DataFrame, as_of,
                    ban_seconds: int = BAN_SECONDS) -> DataFrame:
    """Compare a store dump with the bans the log implies at the dump time.

    Output: ``ip, store_time, log_time, status`` with status ``both``,
    ``store_only`` or ``log_only``.
    """
    stored = store.where(F.col("detection_time").isNotNull()).select(
        "ip", F.col("detection_time").alias("store_time"))
    logged = active_bans(detections, as_of, ban_seconds).select(
        "ip", F.col("detection_time").alias("log_time"))
    status = (F.when(F.col("store_time").isNotNull() & F.col("log_time").isNotNull(), "both")
              .when(F.col("store_time").isNotNull(), "store_only").otherwise("log_only"))
    return stored.join(logged, "ip", "full").select("ip", "store_time", "log_time",
                                                     status.alias("status"))
