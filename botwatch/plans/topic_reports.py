"""Jobs over the raw click topic and spool lines: decoding and ingest health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.functions.timecols import epoch_seconds
from botwatch.operators import activity, decode, ingest, relay, windows
from botwatch.session import run_dir
from botwatch.settings import DetectionRule
from botwatch.sources import tables, topic

LIVE_REPORT_TIME = "2024-05-06T01:00:00"


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return tables.click_topic(spark, folder)


def _topic_events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.events_from_clicks(decode.topic_clicks(_topic(spark, folder)))


# Acceptance of wire records, in DuckDB: the text is valid JSON and an
# object, unix_time an integer in range, ip a string, category_id absent,
# null or an int, type absent, null or a string.
_ACCEPT = """
v AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS js FROM t),
a AS (SELECT *, coalesce(json_type(js) = 'OBJECT'
        AND json_type(js, '$.unix_time') IN ('UBIGINT', 'BIGINT')
        AND TRY_CAST(json_extract(js, '$.unix_time') AS BIGINT) BETWEEN 0 AND 253402300799
        AND json_type(js, '$.ip') = 'VARCHAR'
        AND (json_type(js, '$.category_id') IS NULL OR json_type(js, '$.category_id') = 'NULL'
             OR (json_type(js, '$.category_id') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(json_extract(js, '$.category_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647))
        AND (json_type(js, '$.type') IS NULL OR json_type(js, '$.type') IN ('NULL', 'VARCHAR')), false) AS accepted
      FROM v),
d AS (SELECT *,
        CASE WHEN accepted THEN to_timestamp(json_extract(js, '$.unix_time')::BIGINT) END AS event_time,
        CASE WHEN accepted THEN json_extract_string(js, '$.category_id')::INTEGER END AS category_id,
        CASE WHEN accepted THEN json_extract_string(js, '$.ip') END AS ip,
        CASE WHEN accepted THEN json_extract_string(js, '$.type') END AS event_type
      FROM a)
"""

TOPIC_DECODED = ("WITH t AS (SELECT partition, \"offset\", \"timestamp\", value, decode(value) AS raw "
                 "FROM click_topic),\n" + _ACCEPT)
SPOOL_DECODED = ("WITH t AS (SELECT file_path, line_no, value, CASE WHEN value LIKE '%' || chr(13) "
                 "THEN left(value, length(value) - 1) ELSE value END AS raw FROM spool_lines),\n" + _ACCEPT)


def payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each bus record's payload text with its position."""
    return decode.payload_text(_topic(spark, folder))


PAYLOAD_TEXT_SQL = 'SELECT partition, "offset", decode(value) AS value_text FROM click_topic'


def decode_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed bus records as typed click events."""
    return decode.topic_clicks(_topic(spark, folder))


DECODE_CLICKS_SQL = TOPIC_DECODED + """
SELECT partition, "offset", event_time, category_id, ip, event_type FROM d WHERE accepted
"""


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bus records that cannot be decoded, with position, text and reason."""
    return decode.topic_rejects(_topic(spark, folder))


def decode_spool_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed spool lines as typed click events with file and line."""
    return decode.spool_clicks(tables.spool_lines(spark, folder))


DECODE_SPOOL_LINES_SQL = SPOOL_DECODED + """
SELECT file_path, line_no, event_time, category_id, ip, event_type FROM d WHERE accepted
"""


def spool_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Spool lines that are not click records, exactly as stored."""
    return decode.spool_rejects(tables.spool_lines(spark, folder))


SPOOL_REJECTS_SQL = SPOOL_DECODED + "SELECT file_path, line_no, value FROM d WHERE NOT accepted"


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and rejects per bus partition and per spool file."""
    return ingest.reject_summary(decode.decode_topic(_topic(spark, folder)),
                                 decode.decode_spool(tables.spool_lines(spark, folder)))


REJECT_SUMMARY_SQL = f"""
WITH topic AS ({TOPIC_DECODED} SELECT 'click_topic' AS source, partition::VARCHAR AS container, accepted FROM d),
spool AS ({SPOOL_DECODED} SELECT 'spool_lines' AS source, file_path AS container, accepted FROM d),
u AS (SELECT * FROM topic UNION ALL SELECT * FROM spool)
SELECT source, container, count(*) AS records, count(*) FILTER (WHERE NOT accepted) AS rejected,
       (count(*) FILTER (WHERE NOT accepted))::DOUBLE / count(*) AS reject_share
FROM u GROUP BY source, container
"""


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once."""
    return ingest.repeated_payloads(_topic(spark, folder))


REPEATED_PAYLOADS_SQL = """
SELECT decode(value) AS value_text, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM click_topic WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived more than 10 minutes behind the newest delivered event."""
    return ingest.late_arrivals(decode.decode_topic(_topic(spark, folder), keep=("timestamp",)), 600)


LATE_ARRIVALS_SQL = TOPIC_DECODED + """,
m AS (SELECT *, max(CASE WHEN accepted THEN epoch(event_time) END) OVER (
        ORDER BY "timestamp", partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM d)
SELECT partition, "offset", ip, event_time, "timestamp" AS send_time,
       (prior_max - epoch(event_time))::BIGINT AS lag_seconds
FROM m WHERE accepted AND prior_max - epoch(event_time) >= 601
"""


def event_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records and addresses per exact event-type spelling."""
    return ingest.event_type_profile(decode.topic_clicks(_topic(spark, folder)))


EVENT_TYPE_PROFILE_SQL = TOPIC_DECODED + """
SELECT event_type, count(*) AS records, count(DISTINCT ip) AS ips, event_type IS NOT NULL AS is_request
FROM d WHERE accepted GROUP BY event_type
"""


def ingest_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, accepted events, bytes and partitions per send-time minute."""
    return ingest.ingest_rate(decode.decode_topic(_topic(spark, folder), keep=("timestamp", "value")))


INGEST_RATE_PER_MINUTE_SQL = TOPIC_DECODED + """
SELECT date_trunc('minute', "timestamp") AS minute_start, count(*) AS records,
       count(*) FILTER (WHERE accepted) AS accepted,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT partition) AS partitions
FROM d GROUP BY 1
"""


def topic_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Live click rates from the decoded topic at 2024-05-06 01:00 UTC."""
    return activity.click_rates(_topic_events(spark, folder), epoch_seconds(LIVE_REPORT_TIME), 600)


TOPIC_CLICK_RATES_SQL = TOPIC_DECODED + """
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       (count(*) FILTER (WHERE event_type = 'click')) / 10.0 AS clicks_per_minute,
       (count(*) FILTER (WHERE event_type = 'click'))::DOUBLE / count(*) AS click_share
FROM d WHERE accepted AND event_type IS NOT NULL
  AND event_time >= TIMESTAMPTZ '2024-05-06 00:50:00+00' AND event_time < TIMESTAMPTZ '2024-05-06 01:00:00+00'
GROUP BY ip
"""


def topic_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Live category transitions from the decoded topic at 2024-05-06 01:00 UTC."""
    return activity.transitions(_topic_events(spark, folder), epoch_seconds(LIVE_REPORT_TIME), 600)


TOPIC_TRANSITIONS_SQL = TOPIC_DECODED + """,
s AS (SELECT ip, category_id, lag(category_id) OVER (PARTITION BY ip ORDER BY event_time, category_id) AS prev
      FROM d WHERE accepted AND category_id IS NOT NULL
        AND event_time >= TIMESTAMPTZ '2024-05-06 00:50:00+00' AND event_time < TIMESTAMPTZ '2024-05-06 01:00:00+00')
SELECT ip, prev AS from_category, category_id AS to_category, count(*) AS transitions
FROM s WHERE prev IS NOT NULL GROUP BY ALL
"""


def topic_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Batch detection over the whole decoded topic, late records included."""
    return windows.detect_bots(_topic_events(spark, folder), DetectionRule(10, limit=20))


TOPIC_DETECTIONS_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type FROM d WHERE accepted)
SELECT ip, to_timestamp(t - t % 10) AS window_start, to_timestamp(t - t % 10 + 10) AS window_end,
       count(event_type) AS events_count, to_timestamp(t - t % 10 + 10) AS detection_time
FROM c GROUP BY ip, t - t % 10 HAVING count(event_type) > 20
"""


def detection_coverage_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, detections found on the topic, in the spool files that feed it, and in both."""
    rule = DetectionRule(10, limit=20)
    spool = decode.events_from_clicks(decode.spool_clicks(tables.relayed_spool_lines(spark, folder)))
    return windows.compare_detections(windows.detect_bots(_topic_events(spark, folder), rule),
                                      windows.detect_bots(spool, rule), "topic", "spool")


DETECTION_COVERAGE_BY_SOURCE_SQL = TOPIC_DECODED + """,
on_topic AS (SELECT ip, epoch(event_time)::BIGINT // 10 * 10 AS w FROM d WHERE accepted
      GROUP BY ALL HAVING count(event_type) > 20),
in_spool AS (""" + SPOOL_DECODED.replace("FROM spool_lines", "FROM relayed_spool_lines") + """
      SELECT ip, epoch(event_time)::BIGINT // 10 * 10 AS w FROM d WHERE accepted
      GROUP BY ALL HAVING count(event_type) > 20)
SELECT to_timestamp(coalesce(on_topic.w, in_spool.w) // 3600 * 3600) AS hour_start, count(on_topic.w) AS topic_detections,
       count(in_spool.w) AS spool_detections, count(on_topic.w + in_spool.w) AS found_in_both,
       count(on_topic.w) - count(on_topic.w + in_spool.w) AS topic_only, count(in_spool.w) - count(on_topic.w + in_spool.w) AS spool_only
FROM on_topic FULL JOIN in_spool USING (ip, w) GROUP BY ALL
"""


def stream_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Records a 10-minute watermark drops when the topic arrives in one-minute batches."""
    return ingest.late_drops(decode.decode_topic(_topic(spark, folder), keep=("timestamp",)), 600, 60, 10)


STREAM_LATE_DROPS_SQL = TOPIC_DECODED + """,
b AS (SELECT *, epoch_us(date_trunc('minute', "timestamp")) AS k, epoch(event_time)::BIGINT AS t
      FROM d WHERE accepted),
m AS (SELECT k, max(t) AS mx FROM b GROUP BY k),
w AS (SELECT k, max(mx) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS wm FROM m)
SELECT ip, to_timestamp(t - t % 10) AS window_start, count(*) AS dropped, count(event_type) AS dropped_requests
FROM b JOIN w USING (k) WHERE t - t % 10 + 10 <= wm GROUP BY ip, t - t % 10
"""


def relay_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spool lines with fewer messages on the topic than copies in the files.

    Every missing copy is also written as a message, ready to be published.
    """
    root = run_dir(spark, "relay_loss_report")
    relay.lost_lines(tables.relayed_spool_lines(spark, folder), _topic(spark, folder)).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    topic.publish(relay.missing_messages(report), topic.TopicTarget(mirror_path=f"{root}/messages"))
    return report


RELAY_LOSS_REPORT_SQL = """
WITH l AS (SELECT value, count(*) AS lines, min(file_path) AS first_file FROM relayed_spool_lines GROUP BY value),
m AS (SELECT value AS payload, count(*) AS n FROM click_topic WHERE value IS NOT NULL GROUP BY value)
SELECT value, lines, coalesce(n, 0) AS messages, lines - coalesce(n, 0) AS missing, first_file
FROM l LEFT JOIN m ON encode(value) = payload WHERE lines > coalesce(n, 0)
"""
