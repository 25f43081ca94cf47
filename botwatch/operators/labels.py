"""Labelling events as bot traffic.

Two labels exist.  The *snapshot* label marks an event when its address is
on the ban list read at one moment, as a live micro-batch does.  The
*point-in-time* label marks an event when a ban of its address covered the
moment the event happened; it is the repeatable answer a relabelling or a
report needs.

The point-in-time label is an interval join.  Bans are first merged into
disjoint episodes per address, then each episode is listed under every
time bucket it touches; events join on ``(ip, bucket)`` with the interval
as a residual condition.  Join keys therefore stay narrow even for an
address that is banned for hours, each event meets at most the one or two
episodes of its bucket (no pairs multiply), and a hot address's events are
spread over many keys that adaptive execution can split further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import MICROS, floor_to, micros, to_ts

BUCKET_SECONDS = 600


def episode_buckets(episodes: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each episode once per time bucket it touches.

    Output: ``ip, bucket, ban_start_us, ban_end_us`` plus the episode's own
    columns.
    """
    b = bucket_seconds * MICROS
    s, e = micros("ban_start"), micros("ban_end")
    return (episodes.withColumn("ban_start_us", s).withColumn("ban_end_us", e)
            .withColumn("bucket", F.explode(F.sequence(
                F.floor(F.col("ban_start_us") / b), F.floor((F.col("ban_end_us") - 1) / b)))))


def _event_bucket(events: DataFrame, bucket_seconds: int) -> DataFrame:
    return (events.withColumn("_t_us", F.col("event_seconds") * MICROS)
            .withColumn("bucket", F.floor(F.col("event_seconds") / bucket_seconds)))


def flag_banned(events: DataFrame, episodes: DataFrame, flag: str = "banned",
                bucket_seconds: int = BUCKET_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add boolean ``flag``: a ban of the event's exact address covered its time.

    ``events`` needs ``ip`` and ``event_seconds`` (either may be null, which
    gives false).  Every event row is kept exactly once because episodes of
    one address are disjoint.  ``keep`` names episode columns to carry over
    (null when not banned).
    """
    eps = episode_buckets(episodes, bucket_seconds).select(
        F.col("ip").alias("_ep_ip"), F.col("bucket").alias("_ep_bucket"),
        "ban_start_us", "ban_end_us", *keep)
    ev = _event_bucket(events, bucket_seconds)
    cond = ((ev["ip"] == eps["_ep_ip"]) & (ev["bucket"] == eps["_ep_bucket"])
            & (ev["_t_us"] >= eps["ban_start_us"]) & (ev["_t_us"] < eps["ban_end_us"]))
    joined = ev.join(eps, cond, "left")
    return (joined.withColumn(flag, F.col("_ep_ip").isNotNull())
            .drop("_ep_ip", "_ep_bucket", "ban_start_us", "ban_end_us", "_t_us", "bucket"))


def label_history(archive: DataFrame, episodes: DataFrame,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Relabel archive rows point in time; all archive columns, ``is_bot`` replaced."""
    cols = archive.columns
    ev = archive.withColumnRenamed("is_bot", "_stored").withColumn("event_seconds", F.col("time"))
    flagged = flag_banned(ev, episodes, "is_bot", bucket_seconds)
    return flagged.select(*cols)


def label_snapshot(archive: DataFrame, banned: DataFrame) -> DataFrame:
    """Mark rows whose address is on one ban-list snapshot: ``id, ip, time, is_bot``.

    ``banned`` holds one row per banned address (column ``ip``).  The list
    is a left join's build side; its size is bounded by the addresses
    banned at one moment, and adaptive execution broadcasts it only when
    its measured size allows.
    """
    listed = banned.select(F.col("ip").alias("_ban_ip")).distinct()
    joined = archive.join(listed, archive["ip"] == listed["_ban_ip"], "left")
    return joined.select("id", "ip", "time", F.col("_ban_ip").isNotNull().alias("is_bot"))


def episode_traffic(events: DataFrame, episodes: DataFrame,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Traffic each address sent while banned, per episode.

    Output: ``ip, ban_start, ban_end, requests, clicks, categories``; an
    episode without traffic gets zeros.  Events meet episodes in an inner
    join (so adaptive execution may split a hot address on either side);
    the per-episode totals are then attached to every episode.
    """
    keys = ["ip", "ban_start", "ban_end"]
    eps = episode_buckets(episodes.select(*keys), bucket_seconds)
    requests = _event_bucket(events.where(F.col("event_type").isNotNull()), bucket_seconds)
    cond = ((requests["ip"] == eps["ip"]) & (requests["bucket"] == eps["bucket"])
            & (requests["_t_us"] >= eps["ban_start_us"]) & (requests["_t_us"] < eps["ban_end_us"]))
    hits = requests.join(eps, cond, "inner").select(
        eps["ip"], "ban_start", "ban_end", "event_type", "category_id")
    totals = hits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_distinct("category_id").alias("categories"))
    return (episodes.select(*keys).join(totals, keys, "left")
            .select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("requests", "clicks", "categories")]))


def stale_list_traffic(events: DataFrame, detections: DataFrame, episodes: DataFrame,
                       ban_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Per time bucket: requests a ban list read at the bucket start would block,
    against requests from addresses banned when they were made.

    The list read at bucket start ``h`` holds the addresses with a
    detection in ``(h - ban, h]``; with a ban shorter than the bucket each
    detection falls into at most one such list, so the lists are built by
    placing every detection under the one bucket start it covers.
    Output: ``hour_start, requests, listed_requests, banned_requests``.
    """
    if ban_seconds > bucket_seconds:
        raise ValueError("the ban must not be longer than the bucket")
    d = micros("detection_time")
    start = d + F.pmod(-d, F.lit(bucket_seconds * MICROS))
    listed = (detections.where(start < d + ban_seconds * MICROS)
              .select("ip", (start / MICROS).cast("bigint").alias("_h")).distinct())
    requests = events.where(F.col("event_type").isNotNull())
    flagged = flag_banned(requests.withColumn("_h", floor_to("event_seconds", bucket_seconds)),
                          episodes, "banned")
    marked = flagged.join(listed.withColumn("listed", F.lit(True)), ["ip", "_h"], "left")
    return (marked.groupBy("_h").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("listed").isNotNull()).alias("listed_requests"),
                F.count_if("banned").alias("banned_requests"))
            .select(to_ts("_h").alias("hour_start"), "requests", "listed_requests",
                    "banned_requests"))


def episode_label_lag(archive: DataFrame, episodes: DataFrame,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """How far stored live labels trail each ban episode.

    For every episode: the address's archived requests inside it, how many
    were stored as bot traffic and how many not (false or null), and the
    seconds (fractions kept) from the episode start to the first request
    stored as bot (null when none was).  Archive rows meet episodes in the bucketed
    interval join of :func:`flag_banned`.  Output: ``ip, ban_start,
    ban_end, requests, stored_bot, stored_not_bot, label_lag_seconds``.
    """
    keys = ["ip", "ban_start", "ban_end"]
    eps = episode_buckets(episodes.select(*keys), bucket_seconds)
    rows = _event_bucket(archive.where(F.col("type").isNotNull())
                         .withColumn("event_seconds", F.col("time")), bucket_seconds)
    cond = ((rows["ip"] == eps["ip"]) & (rows["bucket"] == eps["bucket"])
            & (rows["_t_us"] >= eps["ban_start_us"]) & (rows["_t_us"] < eps["ban_end_us"]))
    hits = rows.join(eps, cond, "inner").select(eps["ip"], "ban_start", "ban_end", "is_bot",
                                                "event_seconds")
    stored = F.col("is_bot") == F.lit(True)
    totals = hits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(stored).alias("stored_bot"),
        F.min(F.when(stored, F.col("event_seconds"))).alias("_first"))
    lag = F.col("_first") - micros("ban_start") / MICROS
    return (episodes.select(*keys).join(totals, keys, "left")
            .select(*keys, F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("stored_bot", F.lit(0)).cast("bigint").alias("stored_bot"),
                    (F.coalesce("requests", F.lit(0)) - F.coalesce("stored_bot", F.lit(0)))
                    .cast("bigint").alias("stored_not_bot"),
                    lag.cast("double").alias("label_lag_seconds")))
