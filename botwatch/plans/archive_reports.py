"""Jobs over the event archive: windows, detections, rates, transitions, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.functions.timecols import epoch_seconds
from botwatch.operators import (activity, archive as arch, bans, behaviour, billing, bursts, decode, summaries, visits,
                                windows)
from botwatch.session import run_dir
from botwatch.settings import DetectionRule
from botwatch.sources import spool, tables

REPORT_TIME = "2024-05-06T00:00:00"
SCORE_FROM = "2024-05-05T22:00:00"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.events_from_archive(tables.click_archive(spark, folder))


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per address in 10-second tumbling windows."""
    return windows.request_counts(_events(spark, folder), DetectionRule(10))


REQUEST_COUNTS_SQL = """
SELECT ip, to_timestamp(time - time % 10) AS window_start,
       to_timestamp(time - time % 10 + 10) AS window_end, count(type) AS events_count
FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL
GROUP BY ip, time - time % 10
"""


def request_counts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per address in 10-second windows sliding by 5 seconds."""
    return windows.request_counts(_events(spark, folder), DetectionRule(10, 5))


_SLIDING_COUNTS = """
WITH e AS (SELECT ip, time, type FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL),
w AS (SELECT ip, time - time % 5 AS s, type FROM e
      UNION ALL SELECT ip, time - time % 5 - 5 AS s, type FROM e)
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       count(type) AS events_count
FROM w GROUP BY ip, s
"""
REQUEST_COUNTS_SLIDING_SQL = _SLIDING_COUNTS


def bot_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses over 20 requests in a 10-second window, stamped at window end."""
    return windows.detect_bots(_events(spark, folder), DetectionRule(10, limit=20))


BOT_DETECTIONS_SQL = f"""
SELECT *, window_end AS detection_time FROM ({REQUEST_COUNTS_SQL}) c WHERE events_count > 20
"""


def bot_detections_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Detection over 10-second windows starting every 5 seconds."""
    return windows.detect_bots(_events(spark, folder), DetectionRule(10, 5, limit=20))


BOT_DETECTIONS_SLIDING_SQL = f"""
SELECT *, window_end AS detection_time FROM ({_SLIDING_COUNTS}) c WHERE events_count > 20
"""


def detection_rule_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Detections, addresses and bot requests for windows of 10 and 60 s and
    limits of 10, 20 and 50."""
    return windows.rule_sweep(_events(spark, folder), [10, 60], [10, 20, 50])


DETECTION_RULE_SWEEP_SQL = """
WITH e AS (SELECT ip, time, type FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL),
w AS (SELECT * FROM (VALUES (10), (60)) w(window_seconds)),
c AS (SELECT w.window_seconds, ip, time - time % w.window_seconds AS s, count(type) AS n
      FROM e, w GROUP BY 1, 2, 3),
r AS (SELECT window_seconds, limit_requests FROM w, (VALUES (10), (20), (50)) l(limit_requests))
SELECT r.window_seconds::INTEGER AS window_seconds, r.limit_requests::INTEGER AS limit_requests,
       count(c.ip) FILTER (WHERE c.n > r.limit_requests) AS detections,
       count(DISTINCT c.ip) FILTER (WHERE c.n > r.limit_requests) AS ips,
       coalesce(sum(c.n) FILTER (WHERE c.n > r.limit_requests), 0)::BIGINT AS bot_requests
FROM r LEFT JOIN c ON c.window_seconds = r.window_seconds GROUP BY 1, 2
"""


def bot_burst_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Request mix of each detected 10-second burst."""
    return windows.describe_bursts(_events(spark, folder), 10, 20)


BOT_BURST_PROFILE_SQL = """
SELECT ip, to_timestamp(time - time % 10) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'view') AS views,
       (count(*) FILTER (WHERE type = 'click'))::DOUBLE / count(*) AS click_share,
       count(DISTINCT category_id) AS categories, count(DISTINCT time) AS seconds_active
FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL
GROUP BY ip, time - time % 10 HAVING count(*) > 20
"""


def bot_ip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per detected address: detections, first and last, peak, requests, ban episodes.

    The 10-second counts of every address are computed once.  An
    address's requests are the sum of its window counts (each request lies
    in exactly one tumbling window), so the archive is scanned once.
    """
    rule = DetectionRule(10, limit=20)
    counts = windows.request_counts(_events(spark, folder), rule)
    hit = F.col("events_count") > rule.limit
    per_ip = counts.groupBy("ip").agg(
        F.count_if(hit).alias("detections"),
        F.min(F.when(hit, F.col("window_end"))).alias("first_detection"),
        F.max(F.when(hit, F.col("window_end"))).alias("last_detection"),
        F.max(F.when(hit, F.col("events_count"))).alias("peak_count"),
        F.sum("events_count").cast("bigint").alias("requests"))
    found = windows.detect(counts, rule.limit)
    episodes = (bans.ban_episodes(found.select("ip", "detection_time"))
                .groupBy("ip").agg(F.count(F.lit(1)).alias("episodes")))
    return (per_ip.where(F.col("detections") > 0).join(episodes, "ip")
            .select("ip", "detections", "first_detection", "last_detection", "peak_count",
                    "requests", "episodes"))


BOT_IP_SUMMARY_SQL = """
WITH e AS (SELECT ip, time, type FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL),
d AS (SELECT ip, time - time % 10 + 10 AS we, count(type) AS n FROM e
      GROUP BY ip, time - time % 10 HAVING count(type) > 20),
g AS (SELECT ip, we, CASE WHEN lag(we) OVER (PARTITION BY ip ORDER BY we) + 600 >= we
                     THEN 0 ELSE 1 END AS new_episode FROM d),
r AS (SELECT ip, count(type) AS requests FROM e GROUP BY ip)
SELECT d.ip, count(*) AS detections, to_timestamp(min(d.we)) AS first_detection,
       to_timestamp(max(d.we)) AS last_detection, max(n) AS peak_count,
       any_value(r.requests) AS requests,
       (SELECT sum(new_episode) FROM g WHERE g.ip = d.ip)::BIGINT AS episodes
FROM d JOIN r USING (ip) GROUP BY d.ip
"""


def request_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of per-address 10-second counts per hour."""
    return windows.request_rate_quantiles(_events(spark, folder), 10, 3600)


def distinct_ips_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, requests and approximate distinct addresses per hour."""
    return windows.distinct_ips_hourly(_events(spark, folder))


def click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Click rates over the 10 minutes before the report time."""
    return activity.click_rates(_events(spark, folder), epoch_seconds(REPORT_TIME), 600)


def _rates_sql(source: str, t0: str) -> str:
    return f"""
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'view') AS views,
       (count(*) FILTER (WHERE type = 'click')) / 10.0 AS clicks_per_minute,
       (count(*) FILTER (WHERE type = 'click'))::DOUBLE / count(*) AS click_share
FROM ({source}) s
WHERE ip IS NOT NULL AND time >= epoch(TIMESTAMPTZ '{t0}+00') - 600
  AND time < epoch(TIMESTAMPTZ '{t0}+00') AND type IS NOT NULL
GROUP BY ip
"""


CLICK_RATES_SQL = _rates_sql("SELECT ip, time, type FROM click_archive", "2024-05-06 00:00:00")


def transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Category transitions over the 10 minutes before the report time."""
    return activity.transitions(_events(spark, folder), epoch_seconds(REPORT_TIME), 600)


def _transitions_sql(source: str, t0: str) -> str:
    return f"""
WITH s AS (SELECT ip, category_id, lag(category_id) OVER (PARTITION BY ip ORDER BY time, category_id) AS prev
           FROM ({source}) x
           WHERE ip IS NOT NULL AND category_id IS NOT NULL
             AND time >= epoch(TIMESTAMPTZ '{t0}+00') - 600 AND time < epoch(TIMESTAMPTZ '{t0}+00'))
SELECT ip, prev AS from_category, category_id AS to_category, count(*) AS transitions
FROM s WHERE prev IS NOT NULL GROUP BY ALL
"""


TRANSITIONS_SQL = _transitions_sql("SELECT ip, time, category_id FROM click_archive",
                                   "2024-05-06 00:00:00")


def rolling_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Click rates in 10-minute windows sliding by one minute."""
    return activity.rolling_click_rates(_events(spark, folder), 600, 60)


ROLLING_CLICK_RATES_SQL = """
WITH e AS (SELECT ip, time, type FROM click_archive
           WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL),
w AS (SELECT ip, time - time % 60 - 60 * k AS s, type FROM e, range(10) r(k))
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE type = 'click') AS clicks,
       count(*) FILTER (WHERE type = 'view') AS views,
       (count(*) FILTER (WHERE type = 'click')) / 10.0 AS clicks_per_minute,
       (count(*) FILTER (WHERE type = 'click'))::DOUBLE / count(*) AS click_share
FROM w GROUP BY ip, s
"""


def category_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide category transitions over the whole archive."""
    return activity.transition_matrix(_events(spark, folder))


CATEGORY_TRANSITION_MATRIX_SQL = """
WITH s AS (SELECT ip, category_id, lag(category_id) OVER (PARTITION BY ip ORDER BY time, category_id) AS prev
           FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL AND category_id IS NOT NULL)
SELECT prev AS from_category, category_id AS to_category, count(*) AS transitions,
       count(DISTINCT ip) AS ips
FROM s WHERE prev IS NOT NULL GROUP BY ALL
"""


def bot_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archived events stored as bot traffic."""
    return arch.bot_events(tables.click_archive(spark, folder))


BOT_TRAFFIC_REPORT_SQL = "SELECT * FROM click_archive WHERE is_bot"


def bot_report_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bot traffic per address."""
    return arch.bot_report_by_ip(tables.click_archive(spark, folder))


BOT_REPORT_BY_IP_SQL = """
SELECT ip, count(*) FILTER (WHERE is_bot) AS flagged, count(*) AS rows,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*) AS flagged_share,
       min(time) FILTER (WHERE is_bot) AS first_flagged, max(time) FILTER (WHERE is_bot) AS last_flagged
FROM click_archive GROUP BY ip HAVING count(*) FILTER (WHERE is_bot) > 0
"""


def ip_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses spelled several ways that differ only in case or blanks."""
    return arch.ip_variants(tables.click_archive(spark, folder))


IP_VARIANTS_SQL = """
WITH c AS (SELECT ip, is_bot,
                  translate(regexp_replace(ip, '^\\s+|\\s+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical_ip
           FROM click_archive WHERE ip IS NOT NULL)
SELECT canonical_ip, count(DISTINCT ip) AS spellings, count(*) AS rows,
       count(*) FILTER (WHERE is_bot) AS bot_rows
FROM c GROUP BY canonical_ip HAVING count(DISTINCT ip) >= 2
"""


def archive_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive partitioned by event date; returns the written table."""
    out = run_dir(spark, "archive_by_date")
    arch.write_by_date(arch.with_event_date(tables.click_archive(spark, folder)), out)
    schema = T.StructType([*arch.ARCHIVE_ROW.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(out).select(*arch.ARCHIVE_COLUMNS, "event_date")


ARCHIVE_BY_DATE_SQL = """
SELECT *, CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS event_date FROM click_archive
"""


def click_log_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write archived clicks as JSON lines, read them back and decode them."""
    out = run_dir(spark, "click_log")
    records = arch.wire_records(tables.click_archive(spark, folder), keep_nulls=False)
    spool.write_click_log(records, out)
    lines = spool.read_text_lines(spark, out)
    clicks = decode.spool_clicks(lines)
    return clicks.select(F.unix_seconds("event_time").alias("unix_time"), "category_id", "ip",
                         F.col("event_type").alias("type"))


CLICK_LOG_ROUNDTRIP_SQL = """
SELECT time AS unix_time, category_id, ip, type FROM click_archive
WHERE ip IS NOT NULL AND time IS NOT NULL
"""


def archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Republish archived events to the click topic as wire records."""
    from botwatch.sources import topic
    out = run_dir(spark, "archive_replay")
    messages = arch.topic_messages(tables.click_archive(spark, folder))
    topic.publish(messages, topic.TopicTarget(mirror_path=out))
    return spark.read.parquet(out).select("key", "value")


def sustained_rate_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses over 120 requests in a 60-second window starting every 10 seconds.

    A slow bot can stay under 20 requests per 10 seconds yet keep up two
    requests a second for minutes; this longer rule catches it.  Counts
    are totalled per 10-second bucket first and rolled up into the six
    windows holding each bucket.
    """
    return windows.detect_bots(_events(spark, folder), DetectionRule(60, 10, limit=120))


SUSTAINED_RATE_DETECTIONS_SQL = """
WITH e AS (SELECT ip, time, type FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL),
w AS (SELECT ip, time - time % 10 - 10 * k AS s, type FROM e, range(6) r(k))
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end,
       count(type) AS events_count, to_timestamp(s + 60) AS detection_time
FROM w GROUP BY ip, s HAVING count(type) > 120
"""


def category_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, addresses with 20 or more requests that put at least half of them
    into one category and at least three times that category's site-wide share."""
    return activity.category_outliers(_events(spark, folder), 20, 0.5, 3.0, 3600)


CATEGORY_RATE_OUTLIERS_SQL = """
WITH c AS (SELECT time - time % 3600 AS h, ip, category_id, count(*) AS requests FROM click_archive
           WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL
           GROUP BY ALL),
i AS (SELECT *, sum(requests) OVER (PARTITION BY h, ip) AS ip_requests FROM c),
s AS (SELECT h, category_id, sum(requests) / sum(sum(requests)) OVER (PARTITION BY h) AS site_share
      FROM c GROUP BY h, category_id)
SELECT to_timestamp(i.h) AS hour_start, i.category_id, ip, requests, ip_requests::BIGINT AS ip_requests,
       requests / ip_requests AS ip_share, site_share
FROM i JOIN s USING (h, category_id)
WHERE ip_requests >= 20 AND requests / ip_requests >= 0.5 AND requests / ip_requests >= site_share * 3.0
"""


def address_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's visits, parted by pauses of more than ten minutes."""
    return visits.visits(_events(spark, folder), 600)


ADDRESS_VISITS_SQL = """
WITH e AS (SELECT ip, time, type, category_id FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL),
g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY ip ORDER BY time) <= 600 THEN 0 ELSE 1 END AS starts FROM e),
v AS (SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip, to_timestamp(min(time)) AS visit_start, to_timestamp(max(time)) AS visit_end, count(*) AS events,
       count(type) AS requests, count(*) FILTER (WHERE type = 'click') AS clicks,
       count(DISTINCT category_id) AS categories,
       first(category_id ORDER BY time, category_id) FILTER (WHERE category_id IS NOT NULL) AS entry_category,
       last(category_id ORDER BY time, category_id) FILTER (WHERE category_id IS NOT NULL) AS exit_category
FROM v GROUP BY ip, visit
"""


def bot_behaviour_score(spark: SparkSession, folder: str) -> DataFrame:
    """How bot-like each address active since 22:00 behaves, learnt from the labelled traffic before.

    The model is saved, then read back to score with, as later runs do.
    """
    split = epoch_seconds(SCORE_FROM)
    archive = tables.click_archive(spark, folder).where(F.col("ip").isNotNull() & F.col("time").isNotNull())
    path = f"{run_dir(spark, 'bot_behaviour_score')}/model"
    behaviour.learn(archive.where(F.col("time") < split), path)
    return behaviour.score(archive.where(F.col("time") >= split), path)


def rate_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of more than 20 requests in any 10 seconds, wherever they start."""
    return bursts.rate_bursts(_events(spark, folder))


RATE_BURSTS_SQL = """
WITH c AS (SELECT ip, time AS t, count(*) AS n FROM click_archive
           WHERE ip IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL GROUP BY ALL),
s AS (SELECT ip, t - k AS s, sum(n) AS n FROM c, range(10) r(k) GROUP BY ALL HAVING sum(n) > 20),
g AS (SELECT *, CASE WHEN s <= lag(s) OVER w + 10 THEN 0 ELSE 1 END AS fresh FROM s WINDOW w AS (PARTITION BY ip ORDER BY s)),
i AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY s) AS burst FROM g),
b AS (SELECT ip, burst, min(s) AS s, max(s) + 10 AS e, max(n) AS peak FROM i GROUP BY ALL)
SELECT b.ip, to_timestamp(min(t)) AS burst_start, to_timestamp(max(t)) AS burst_end, sum(n)::BIGINT AS requests,
       max(peak)::BIGINT AS peak_requests
FROM b JOIN c ON b.ip = c.ip AND t >= s AND t < e GROUP BY b.ip, burst
"""


def valid_click_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and category, the clicks that can be charged for."""
    return billing.click_statement(_events(spark, folder))


VALID_CLICK_STATEMENT_SQL = """
WITH e AS (SELECT id, ip, time AS t, type, category_id FROM click_archive WHERE ip IS NOT NULL AND time IS NOT NULL),
d AS (SELECT ip, t - t % 10 AS s FROM e GROUP BY ALL HAVING count(type) > 20),
bad AS (SELECT DISTINCT id FROM e JOIN d USING (ip) WHERE t >= s AND t < s + 610)
SELECT to_timestamp(t - t % 3600) AS hour_start, category_id, count(*) AS clicks,
       count(*) FILTER (WHERE id NOT IN (FROM bad)) AS valid_clicks
FROM e WHERE type = 'click' GROUP BY t - t % 3600, category_id
"""


def traffic_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of the last 3 and 6 hours at each hour's end, from stored hourly summaries."""
    path = f"{run_dir(spark, 'traffic_summaries')}/hours"
    summaries.write_summaries(summaries.hourly_summaries(_events(spark, folder)), path)
    return summaries.range_report(summaries.read_summaries(spark, path))
