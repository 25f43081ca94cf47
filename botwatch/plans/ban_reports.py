"""Jobs over the detection log and ban store: bans, episodes, labels, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.timecols import epoch_seconds, ts_literal
from botwatch.operators import activity, ban_filter, bans, case_files, decode, labels
from botwatch.session import run_dir
from botwatch.sources import tables

BAN = 600


def _detections(spark: SparkSession, folder: str) -> DataFrame:
    return bans.detections_of(tables.detection_log(spark, folder))


def _episodes(spark: SparkSession, folder: str) -> DataFrame:
    return bans.ban_episodes(_detections(spark, folder), BAN)


def ban_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """One row per address and window of the detection log."""
    return bans.compact_log(tables.detection_log(spark, folder))


BAN_LOG_COMPACTION_SQL = """
SELECT ip, window_start, window_end, max(events_count) AS events_count,
       min(detection_time) AS first_detection, max(detection_time) AS last_detection,
       count(*) AS emissions, max(batch_id) AS last_batch
FROM detection_log WHERE ip IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
GROUP BY ALL
"""


def active_bans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses banned at 2024-05-06 01:00 UTC."""
    return bans.active_bans(_detections(spark, folder), ts_literal("2024-05-06T01:00:00"), BAN)


ACTIVE_BANS_SQL = """
SELECT ip, max(detection_time) AS detection_time, max(detection_time) + INTERVAL 600 SECOND AS expires_at
FROM detection_log WHERE ip IS NOT NULL AND detection_time <= TIMESTAMPTZ '2024-05-06 01:00:00+00'
GROUP BY ip HAVING max(detection_time) + INTERVAL 600 SECOND > TIMESTAMPTZ '2024-05-06 01:00:00+00'
"""


def released_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses released by 2024-05-06 01:00 UTC."""
    return bans.released_ips(_detections(spark, folder), ts_literal("2024-05-06T01:00:00"), BAN)


RELEASED_IPS_SQL = """
SELECT ip, max(detection_time) AS detection_time, max(detection_time) + INTERVAL 600 SECOND AS released_at
FROM detection_log WHERE ip IS NOT NULL AND detection_time <= TIMESTAMPTZ '2024-05-06 01:00:00+00'
GROUP BY ip HAVING max(detection_time) + INTERVAL 600 SECOND <= TIMESTAMPTZ '2024-05-06 01:00:00+00'
"""


def ban_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detections merged into ban episodes."""
    return _episodes(spark, folder)


_EPISODES = """
WITH d AS (SELECT DISTINCT ip, detection_time AS t FROM detection_log
           WHERE ip IS NOT NULL AND detection_time IS NOT NULL),
g AS (SELECT ip, t, CASE WHEN lag(t) OVER (PARTITION BY ip ORDER BY t) + INTERVAL 600 SECOND >= t
                    THEN 0 ELSE 1 END AS new_episode FROM d),
n AS (SELECT ip, t, sum(new_episode) OVER (PARTITION BY ip ORDER BY t) AS episode FROM g)
SELECT ip, min(t) AS ban_start, max(t) + INTERVAL 600 SECOND AS ban_end, count(*) AS detections
FROM n GROUP BY ip, episode
"""
BAN_EPISODES_SQL = _EPISODES


def ban_time_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Total banned time, episodes and span per address."""
    return bans.ban_time_per_ip(_episodes(spark, folder))


BAN_TIME_PER_IP_SQL = f"""
SELECT ip, count(*) AS episodes,
       sum(epoch_us(ban_end) - epoch_us(ban_start)) / 1e6 AS banned_seconds,
       min(ban_start) AS first_ban_start, max(ban_end) AS last_ban_end
FROM ({_EPISODES}) e GROUP BY ip
"""


def active_ban_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Banned addresses and new detections per minute, 2024-05-05 18:00 to 01:59."""
    return bans.ban_timeline(_detections(spark, folder), ts_literal("2024-05-05T18:00:00"), 480, 60, BAN)


ACTIVE_BAN_TIMELINE_SQL = """
WITH m AS (SELECT TIMESTAMPTZ '2024-05-05 18:00:00+00' + INTERVAL 1 MINUTE * k AS minute_start
           FROM range(480) r(k)),
d AS (SELECT ip, detection_time AS t FROM detection_log WHERE ip IS NOT NULL AND detection_time IS NOT NULL)
SELECT minute_start,
       (SELECT count(DISTINCT ip) FROM d WHERE t <= minute_start AND minute_start < t + INTERVAL 600 SECOND) AS banned_ips,
       (SELECT count(*) FROM d WHERE t >= minute_start AND t < minute_start + INTERVAL 60 SECOND) AS new_detections
FROM m
"""


def detection_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late detections were stamped, per hour of window end."""
    return bans.detection_delays(tables.detection_log(spark, folder), BAN)


DETECTION_DELAY_REPORT_SQL = """
WITH d AS (SELECT window_end, (epoch_us(detection_time) - epoch_us(window_end)) / 1e6 AS delay
           FROM detection_log WHERE window_end IS NOT NULL AND detection_time IS NOT NULL)
SELECT date_trunc('hour', window_end) AS hour_start, count(*) AS detections,
       count(*) FILTER (WHERE delay <= 0) AS prompt, count(*) FILTER (WHERE delay > 0) AS delayed,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay >= 600) AS late_bans
FROM d GROUP BY 1
"""


def ban_store_active(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows still in force at 2024-05-06 00:05 UTC."""
    return bans.store_bans_active(tables.ban_store(spark, folder), ts_literal("2024-05-06T00:05:00"), BAN)


BAN_STORE_ACTIVE_SQL = """
SELECT ip, detection_time, detection_time + INTERVAL 600 SECOND AS expires_at FROM ban_store
WHERE detection_time IS NOT NULL
  AND detection_time + INTERVAL 600 SECOND > TIMESTAMPTZ '2024-05-06 00:05:00+00'
"""


def ban_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ban store with the detection log; writes and returns the new store."""
    updated = bans.upsert_bans(tables.ban_store(spark, folder), tables.detection_log(spark, folder), BAN)
    out = run_dir(spark, "ban_store")
    bans.write_ban_store(updated, out)
    return spark.read.parquet(out)


BAN_STORE_REFRESH_SQL = """
WITH u AS (SELECT ip, detection_time FROM ban_store UNION ALL SELECT ip, detection_time FROM detection_log)
SELECT ip, max(detection_time) AS detection_time, max(detection_time) + INTERVAL 600 SECOND AS expires_at
FROM u WHERE ip IS NOT NULL AND detection_time IS NOT NULL GROUP BY ip
"""


def store_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the store dump with the bans the log implies at the dump time."""
    return bans.reconcile_store(tables.ban_store(spark, folder), _detections(spark, folder),
                                ts_literal("2024-05-06T00:00:00"), BAN)


STORE_LOG_RECONCILIATION_SQL = """
WITH s AS (SELECT ip, detection_time AS store_time FROM ban_store WHERE detection_time IS NOT NULL),
l AS (SELECT ip, max(detection_time) AS log_time FROM detection_log
      WHERE ip IS NOT NULL AND detection_time <= TIMESTAMPTZ '2024-05-06 00:00:00+00'
      GROUP BY ip HAVING max(detection_time) + INTERVAL 600 SECOND > TIMESTAMPTZ '2024-05-06 00:00:00+00')
SELECT coalesce(s.ip, l.ip) AS ip, store_time, log_time,
       CASE WHEN store_time IS NOT NULL AND log_time IS NOT NULL THEN 'both'
            WHEN store_time IS NOT NULL THEN 'store_only' ELSE 'log_only' END AS status
FROM s FULL OUTER JOIN l ON s.ip = l.ip
"""


def ban_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For each archive address, whether it is banned at 2024-05-05 23:00 UTC."""
    archive_ips = tables.click_archive(spark, folder).where(F.col("ip").isNotNull()).select("ip").distinct()
    banned = bans.banned_ips(_detections(spark, folder), ts_literal("2024-05-05T23:00:00"), BAN)
    listed = banned.select(F.col("ip").alias("_ban_ip"))
    return (archive_ips.join(listed, archive_ips["ip"] == listed["_ban_ip"], "left")
            .select("ip", F.col("_ban_ip").isNotNull().alias("is_banned")))


BAN_LOOKUP_SQL = """
SELECT ip, ip IN (SELECT ip FROM detection_log
                  WHERE detection_time <= TIMESTAMPTZ '2024-05-05 23:00:00+00'
                    AND detection_time + INTERVAL 600 SECOND > TIMESTAMPTZ '2024-05-05 23:00:00+00'
                    AND ip IS NOT NULL) AS is_banned
FROM (SELECT DISTINCT ip FROM click_archive WHERE ip IS NOT NULL) a
"""


def label_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Flag archive rows whose address is on the ban list read at 2024-05-06 00:00."""
    banned = bans.banned_ips(_detections(spark, folder), ts_literal("2024-05-06T00:00:00"), BAN)
    return labels.label_snapshot(tables.click_archive(spark, folder), banned)


LABEL_SNAPSHOT_SQL = """
SELECT id, ip, time, coalesce(ip IN (SELECT ip FROM detection_log
       WHERE detection_time <= TIMESTAMPTZ '2024-05-06 00:00:00+00'
         AND detection_time + INTERVAL 600 SECOND > TIMESTAMPTZ '2024-05-06 00:00:00+00'
         AND ip IS NOT NULL), false) AS is_bot
FROM click_archive
"""


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_history(tables.click_archive(spark, folder), _episodes(spark, folder))


def label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel the archive point in time; writes and returns the new table version."""
    out = run_dir(spark, "archive_relabelled")
    _history(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_HISTORY_FLAG = """EXISTS (SELECT 1 FROM detection_log d WHERE d.ip = a.ip
       AND d.detection_time <= to_timestamp(a.time)
       AND to_timestamp(a.time) < d.detection_time + INTERVAL 600 SECOND)"""

LABEL_HISTORY_SQL = f"""
SELECT id, type, ip, coalesce({_HISTORY_FLAG}, false) AS is_bot, time, category_id
FROM click_archive a
"""


def label_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored label against point-in-time label: rows per combination."""
    archive = tables.click_archive(spark, folder).withColumnRenamed("is_bot", "stored_is_bot")
    ev = archive.select("ip", F.col("time").alias("event_seconds"), "stored_is_bot")
    flagged = labels.flag_banned(ev, _episodes(spark, folder), "history_is_bot")
    return flagged.groupBy("stored_is_bot", "history_is_bot").agg(F.count(F.lit(1)).alias("rows"))


LABEL_DISAGREEMENTS_SQL = f"""
SELECT is_bot AS stored_is_bot, coalesce({_HISTORY_FLAG}, false) AS history_is_bot, count(*) AS rows
FROM click_archive a GROUP BY 1, 2
"""


def _flagged_requests(spark: SparkSession, folder: str) -> DataFrame:
    events = decode.events_from_archive(tables.click_archive(spark, folder)).where(
        F.col("event_type").isNotNull())
    return labels.flag_banned(events, _episodes(spark, folder), "banned")


def banned_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of requests from addresses banned at the time."""
    flagged = _flagged_requests(spark, folder)
    hour = F.timestamp_seconds(F.col("event_seconds") - F.pmod("event_seconds", F.lit(3600)))
    return (flagged.groupBy(hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("banned").alias("banned_requests"),
                 F.count_distinct(F.when(F.col("banned"), F.col("ip"))).alias("banned_ips"))
            .select("hour_start", "requests", "banned_requests",
                    (F.col("banned_requests") / F.col("requests")).alias("banned_share"), "banned_ips"))


BANNED_TRAFFIC_SHARE_SQL = f"""
WITH f AS (SELECT time, ip, coalesce({_HISTORY_FLAG}, false) AS banned FROM click_archive a
           WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL)
SELECT to_timestamp(time - time % 3600) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE banned) AS banned_requests,
       (count(*) FILTER (WHERE banned))::DOUBLE / count(*) AS banned_share,
       count(DISTINCT ip) FILTER (WHERE banned) AS banned_ips
FROM f GROUP BY time - time % 3600
"""


def category_bot_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: requests, clicks and requests from banned addresses."""
    flagged = _flagged_requests(spark, folder)
    return (flagged.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("event_type") == "click").alias("clicks"),
                 F.count_if("banned").alias("banned_requests"))
            .withColumn("bot_share", F.col("banned_requests") / F.col("requests")))


CATEGORY_BOT_SHARE_SQL = f"""
WITH f AS (SELECT category_id, type, coalesce({_HISTORY_FLAG}, false) AS banned FROM click_archive a
           WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL)
SELECT category_id, count(*) AS requests, count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE banned) AS banned_requests,
       (count(*) FILTER (WHERE banned))::DOUBLE / count(*) AS bot_share
FROM f GROUP BY category_id
"""


def traffic_per_ban_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic each address kept sending during each of its ban episodes."""
    events = decode.events_from_archive(tables.click_archive(spark, folder))
    return labels.episode_traffic(events, _episodes(spark, folder))


TRAFFIC_PER_BAN_EPISODE_SQL = f"""
WITH e AS ({_EPISODES})
SELECT e.ip, e.ban_start, e.ban_end, count(a.type) AS requests,
       count(*) FILTER (WHERE a.type = 'click') AS clicks,
       count(DISTINCT a.category_id) AS categories
FROM e LEFT JOIN click_archive a ON a.ip = e.ip AND a.type IS NOT NULL
     AND to_timestamp(a.time) >= e.ban_start AND to_timestamp(a.time) < e.ban_end
GROUP BY e.ip, e.ban_start, e.ban_end
"""


def user_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Click rate and browsing summary of addresses not banned at the report time."""
    as_of = "2024-05-06T00:00:00"
    banned = bans.banned_ips(_detections(spark, folder), ts_literal(as_of), BAN)
    events = decode.events_from_archive(tables.click_archive(spark, folder))
    return activity.user_activity(events, banned, epoch_seconds(as_of), 600)


USER_ACTIVITY_REPORT_SQL = """
WITH r AS (SELECT * FROM click_archive WHERE ip IS NOT NULL
           AND time >= epoch(TIMESTAMPTZ '2024-05-06 00:00:00+00') - 600
           AND time < epoch(TIMESTAMPTZ '2024-05-06 00:00:00+00'))
SELECT ip, count(type) AS requests, count(*) FILTER (WHERE type = 'click') AS clicks,
       (count(*) FILTER (WHERE type = 'click'))::DOUBLE / count(type) AS click_share,
       count(DISTINCT category_id) AS categories, greatest(count(category_id) - 1, 0) AS transitions
FROM r WHERE ip NOT IN (SELECT ip FROM detection_log
       WHERE detection_time <= TIMESTAMPTZ '2024-05-06 00:00:00+00'
         AND detection_time + INTERVAL 600 SECOND > TIMESTAMPTZ '2024-05-06 00:00:00+00'
         AND ip IS NOT NULL)
GROUP BY ip HAVING count(type) > 0
"""


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Ban episodes that start within an hour of the same address's previous release."""
    return bans.repeat_episodes(_episodes(spark, folder), 3600)


REPEAT_OFFENDERS_SQL = f"""
WITH e AS ({_EPISODES}),
p AS (SELECT *, lag(ban_end) OVER (PARTITION BY ip ORDER BY ban_start) AS previous_ban_end FROM e)
SELECT ip, ban_start, ban_end, previous_ban_end,
       (epoch_us(ban_start) - epoch_us(previous_ban_end)) / 1e6 AS gap_seconds
FROM p WHERE previous_ban_end IS NOT NULL
  AND ban_start <= previous_ban_end + INTERVAL 3600 SECOND
"""


def ban_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: requests a ban list read at the hour start would block, against
    requests from addresses banned when they were made."""
    events = decode.events_from_archive(tables.click_archive(spark, folder))
    detections = _detections(spark, folder)
    return labels.stale_list_traffic(events, detections, bans.ban_episodes(detections, BAN),
                                     BAN, 3600)


BAN_TRAFFIC_FORECAST_SQL = f"""
WITH r AS (SELECT ip, time, time - time % 3600 AS h FROM click_archive a
           WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL)
SELECT to_timestamp(h) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM detection_log d WHERE d.ip = r.ip
           AND d.detection_time <= to_timestamp(r.h)
           AND to_timestamp(r.h) < d.detection_time + INTERVAL 600 SECOND)) AS listed_requests,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM detection_log d WHERE d.ip = r.ip
           AND d.detection_time <= to_timestamp(r.time)
           AND to_timestamp(r.time) < d.detection_time + INTERVAL 600 SECOND)) AS banned_requests
FROM r GROUP BY h
"""


def episode_label_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per ban episode: requests stored as bot and not, and how late the first bot label came."""
    archive = tables.click_archive(spark, folder).where(
        F.col("ip").isNotNull() & F.col("time").isNotNull())
    return labels.episode_label_lag(archive, _episodes(spark, folder))


EPISODE_LABEL_LAG_SQL = f"""
WITH e AS ({_EPISODES}),
h AS (SELECT e.ip, e.ban_start, e.ban_end, a.is_bot, a.time FROM e JOIN click_archive a
      ON a.ip = e.ip AND a.type IS NOT NULL AND a.time IS NOT NULL
      AND to_timestamp(a.time) >= e.ban_start AND to_timestamp(a.time) < e.ban_end),
t AS (SELECT ip, ban_start, ban_end, count(*) AS requests,
             count(*) FILTER (WHERE is_bot) AS stored_bot,
             min(time) FILTER (WHERE is_bot) AS first_bot FROM h GROUP BY ALL)
SELECT e.ip, e.ban_start, e.ban_end, coalesce(t.requests, 0) AS requests,
       coalesce(t.stored_bot, 0) AS stored_bot,
       coalesce(t.requests, 0) - coalesce(t.stored_bot, 0) AS stored_not_bot,
       t.first_bot - epoch_us(e.ban_start) / 1e6 AS label_lag_seconds
FROM e LEFT JOIN t ON t.ip = e.ip AND t.ban_start = e.ban_start AND t.ban_end = e.ban_end
"""


def ban_case_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the banned addresses did, from an archive kept by address."""
    path = f"{run_dir(spark, 'archive_by_address')}/archive"
    case_files.write_by_address(tables.click_archive(spark, folder), path)
    return case_files.case_histories(case_files.read_by_address(spark, path), tables.ban_store(spark, folder))


BAN_CASE_HISTORIES_SQL = """
SELECT a.*, b.detection_time AS banned_at FROM click_archive a JOIN ban_store b ON a.ip = b.ip
"""


def gatekeeper_filter(spark: SparkSession, folder: str) -> DataFrame:
    """What a stored filter of the banned addresses says of every archived address."""
    path = f"{run_dir(spark, 'gatekeeper_filter')}/filter"
    store = tables.ban_store(spark, folder)
    ban_filter.write_filter(ban_filter.build_filter(store), path)
    seen = tables.click_archive(spark, folder).where(F.col("ip").isNotNull()).select("ip").distinct()
    listed = store.select("ip", F.lit(True).alias("_listed")).distinct()
    known = seen.join(listed, "ip", "left").select("ip", F.col("_listed").isNotNull().alias("is_banned"))
    return ban_filter.blocked(known, ban_filter.read_filter(spark, path))
