"""Streaming jobs on the click topic, the spool and the detection log.

Each job streams its source from the folder's Parquet mirror (every file
once, from the beginning, in one micro-batch when the trigger is
``availableNow``), writes through checkpointed, idempotent sinks into a
fresh run folder under the session's shared folder, and returns what the
sinks hold, read back.  On a cluster the same functions take a Kafka
stream from :func:`botwatch.sources.topic.read_topic` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.timecols import epoch_seconds, ts_literal
from botwatch.operators import activity, archive, ban_table, decode, recovery
from botwatch.plans.topic_reports import TOPIC_DECODED, TOPIC_DETECTIONS_SQL
from botwatch.session import run_dir
from botwatch.settings import DetectionRule
from botwatch.sources import spool, tables, topic
from botwatch.streaming import bans as stream_bans
from botwatch.streaming import ban_feed, clock, corrections, detector, monitor, panels, pipeline, saved_state, sinks

RULE = DetectionRule(window_seconds=10, limit=20, lateness_seconds=600)
MONITOR_TIME = "2024-05-06T02:00:00"


@dataclass(frozen=True)
class RunPaths:
    """The tables and checkpoints of one run."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


# A landed click table after its position columns: the click, its UTC
# event date and the micro-batch that wrote it.
CLICK_TABLE = ("event_time timestamp, category_id int, ip string, event_type string, "
               "event_date date, batch_id bigint")
SPOOL_CLICKS = "file_path string, line_no bigint, " + CLICK_TABLE
ARCHIVE_TABLE = ("id string, type string, ip string, is_bot boolean, time bigint, "
                 "category_id int, event_date date, batch_id bigint")


def new_run(spark: SparkSession, job: str) -> RunPaths:
    return RunPaths(run_dir(spark, job))


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stream_table(spark, folder, "click_topic")


def decoded_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_topic(topic_stream(spark, folder), keep=("topic", "timestamp"))


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where("accepted").select("partition", "offset", *decode.CLICK_COLUMNS)


def start_quarantine(decoded: DataFrame, path: str, checkpoint: str,
                     position: tuple[str, ...] = ("partition", "offset"),
                     reject_text: str = "value_text", trigger: dict | None = None):
    """Write the stream's rejected records with their position, text and reason."""
    def rejects(batch: DataFrame) -> DataFrame:
        return batch.where(~F.col("accepted")).select(
            *position, F.col(reject_text).alias("value_text"), F.col("reject_reason").alias("reason"))
    return sinks.start(decoded, sinks.batch_sink(path, transform=rejects), checkpoint, "append", trigger)


read_log = detector.read_log


def run_detection(spark: SparkSession, decoded: DataFrame, paths: RunPaths, emit: str,
                  clock: str = "event", position: tuple[str, ...] = ("partition", "offset"),
                  rule: DetectionRule = RULE, quarantine: bool = True) -> None:
    """Detector (and, unless another query writes it, the quarantine) on one
    decoded stream, each to completion."""
    if quarantine:
        sinks.run(start_quarantine(decoded, paths.table("quarantine"),
                                   paths.checkpoint("quarantine"), position))
    clicks = decoded.where("accepted").select(*position, *decode.CLICK_COLUMNS)
    sinks.run(detector.start_detector(clicks, rule, paths.table("detection_log"),
                                      paths.checkpoint("detector"), emit, clock))


def detection_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final window counts over the limit, emitted when the watermark closes them."""
    paths = new_run(spark, "detection_stream")
    run_detection(spark, decoded_topic_stream(spark, folder), paths, "final")
    return read_log(spark, paths.table("detection_log"))


def detection_stream_early(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt detector: windows emitted as they pass the limit; the log is reduced."""
    paths = new_run(spark, "detection_stream_early")
    run_detection(spark, decoded_topic_stream(spark, folder), paths, "early")
    reduced = detector.reduce_log(read_log(spark, paths.table("detection_log")))
    return reduced.select(*detector.LOG_COLUMNS)


def processing_clock_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Detector stamping each detection with the wall clock at write time."""
    paths = new_run(spark, "processing_clock_detections")
    run_detection(spark, decoded_topic_stream(spark, folder), paths, "final", clock="processing")
    return read_log(spark, paths.table("detection_log"))


def _panel(spark: SparkSession, folder: str, job: str, build, keys: list[str],
           moment: str = "window_start") -> DataFrame:
    """Run an update-mode panel on the topic stream; returns each key's latest row."""
    paths = new_run(spark, job)
    sinks.use_rocksdb_state(spark)
    panel = build(accepted(decoded_topic_stream(spark, folder)))
    sinks.run(panels.start_panel(panel, paths.table(job), paths.checkpoint(job), moment))
    return panels.read_panel(spark, paths.table(job), panel.schema, keys)


def stream_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running request counts per address in 10-second windows on the topic stream."""
    return _panel(spark, folder, "stream_request_counts",
                  lambda c: panels.request_counts(c, 10, 600), ["ip", "window_start"])


def stream_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Click rates per address in 10-minute windows sliding every minute."""
    return _panel(spark, folder, "stream_click_rates",
                  lambda c: panels.click_rates(c, 600, 60, 600), ["ip", "window_start"])


def stream_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Category transitions per address in 10-minute windows sliding every minute.

    The stream keeps running counts per address, second and category; the
    panel's pairs are derived from the latest counts.
    """
    cells = _panel(spark, folder, "stream_transitions",
                   lambda c: panels.category_cells(c, 600),
                   ["ip", "event_seconds", "category_id"], "timestamp_seconds(event_seconds)")
    return activity.windowed_transitions(cells, 600, 60)


def stream_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Records, requests and approximate distinct addresses per minute."""
    return _panel(spark, folder, "stream_distinct_ips",
                  lambda c: panels.distinct_ips(c, 60, 600), ["window_start"])


def _closed_episodes(spark: SparkSession, folder: str, job: str) -> DataFrame:
    paths = new_run(spark, job)
    sinks.use_rocksdb_state(spark)
    log = tables.stream_table(spark, folder, "detection_log")
    episodes = stream_bans.closed_episodes(log, 600, 600)
    sinks.run(sinks.start(episodes, sinks.batch_sink(paths.table("episodes")),
                          paths.checkpoint("episodes"), "append"))
    written = sinks.read_sink(spark, paths.table("episodes"), stream_bans.EPISODE_TABLE)
    return written.drop("batch_id")


def stream_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Releases emitted once event time passes the end of each ban episode."""
    return _closed_episodes(spark, folder, "stream_releases").select(
        "ip", F.col("ban_end").alias("released_at"), "last_detection")


def stream_ban_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Ban episodes appended to an episode table once the watermark closes them."""
    return _closed_episodes(spark, folder, "stream_ban_episodes").select(
        "ip", "ban_start", "ban_end", "detections")


def topic_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic as a date-partitioned click table with a quarantine."""
    paths = new_run(spark, "topic_ingest_stream")
    sinks.run(pipeline.start_click_table(decoded_topic_stream(spark, folder), paths.table("clicks"),
                                         paths.table("quarantine"), paths.checkpoint("clicks")))
    written = sinks.read_sink(spark, paths.table("clicks"), "partition int, offset bigint, " + CLICK_TABLE)
    return written.select("partition", "offset", *decode.CLICK_COLUMNS, "event_date")


def _ban_rows(folder: str, log_path: str | None = None, with_store: bool = True,
              with_log: bool = True):
    """The ban rows a labeller reads afresh in every micro-batch, for
    detections in ``(since, until]``."""
    def rows(spark: SparkSession, since: int, until: int) -> DataFrame:
        parts = []
        if with_store:
            parts.append(tables.ban_store(spark, folder).select("ip", "detection_time"))
        if with_log:
            log = (tables.detection_log(spark, folder) if log_path is None
                   else detector.read_log_between(spark, log_path, since, until))
            parts.append(log.select("ip", "detection_time"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return rows


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    from botwatch.operators.archive import ARCHIVE_COLUMNS
    return sinks.read_sink(spark, path, ARCHIVE_TABLE).select(*ARCHIVE_COLUMNS)


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every live event with a stable id and a point-in-time bot label.

    The ban list is the ban store plus the detection log.
    """
    paths = new_run(spark, "archive_stream")
    labeller = pipeline.history_labeller(_ban_rows(folder), 600)
    sinks.run(pipeline.start_archiver(decoded_topic_stream(spark, folder), labeller,
                                      paths.table("archive"), paths.checkpoint("archive"),
                                      paths.table("quarantine")))
    return _read_archive(spark, paths.table("archive"))


def detect_and_archive_app(spark: SparkSession, folder: str) -> DataFrame:
    """The whole detector: decode, detect, keep the log, archive labelled events.

    Records are decoded once, into a table that the other queries stream
    from.  The detector runs first and commits its detections; the archiver then
    labels each event against the log as committed and writes the rejected
    records to the quarantine.
    """
    paths = new_run(spark, "detect_and_archive")
    source = decoded_topic_stream(spark, folder)
    sinks.run(pipeline.start_landing(source, paths.table("decoded"), paths.checkpoint("decoded")))
    decoded = pipeline.landed(source, paths.table("decoded"))
    run_detection(spark, decoded, paths, "early", quarantine=False)
    labeller = pipeline.history_labeller(
        _ban_rows(folder, paths.table("detection_log"), with_store=False), 600)
    sinks.run(pipeline.start_archiver(decoded, labeller,
                                      paths.table("archive"), paths.checkpoint("archive"),
                                      paths.table("quarantine")))
    return _read_archive(spark, paths.table("archive"))


def live_ban_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detector and archiver running side by side, as live.

    Each archived micro-batch is labelled against the ban list the
    detector has committed by then, at the batch's median event time; the
    labels therefore depend on how the two queries interleave.
    """
    paths = new_run(spark, "live_ban_labels")
    decoded = decoded_topic_stream(spark, folder)
    clicks = accepted(decoded)
    sinks.use_rocksdb_state(spark)
    det = detector.start_detector(clicks, RULE, paths.table("detection_log"),
                                  paths.checkpoint("detector"), "early", "event")
    labeller = pipeline.snapshot_labeller(
        _ban_rows(folder, paths.table("detection_log"), with_store=False), 600)
    arc = pipeline.start_archiver(decoded, labeller, paths.table("archive"),
                                  paths.checkpoint("archive"))
    sinks.run(det)
    sinks.run(arc)
    return _read_archive(spark, paths.table("archive"))


def live_traffic_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Bans, click rates and transitions of the last ten minutes, as the live monitor keeps them."""
    paths = new_run(spark, "live_traffic_monitor")
    decoded = decoded_topic_stream(spark, folder)
    sinks.run(start_quarantine(decoded, paths.table("quarantine"), paths.checkpoint("quarantine")))
    sinks.run(monitor.start_monitor(decoded, paths.table("monitor"), paths.checkpoint("monitor"), RULE,
                                    as_of=epoch_seconds(MONITOR_TIME)))
    return monitor.report(monitor.read_snapshot(spark, paths.table("monitor")), ts_literal(MONITOR_TIME))


def ingest_spool_folder(spark: SparkSession, spool_folder: str, paths: RunPaths) -> DataFrame:
    """Stream a spool folder into a click table with a quarantine of bad lines.

    Returns the click table: ``file_path, line_no, event_time, category_id,
    ip, event_type``.
    """
    sinks.run(pipeline.start_click_table(
        spool.stream_spool(spark, spool_folder), paths.table("clicks"), paths.table("quarantine"),
        paths.checkpoint("clicks"), ("file_path", "line_no"), reject_text="value",
        prepare=lambda batch: decode.decode_spool(spool.number_lines(batch))))
    written = sinks.read_sink(spark, paths.table("clicks"), SPOOL_CLICKS)
    return written.select("file_path", "line_no", *decode.CLICK_COLUMNS)


def ingest_log(spark: SparkSession, log: str, paths: RunPaths) -> DataFrame:
    """Load one large log file into a click table, and its bad lines into a quarantine.

    Returns the clicks: ``line_no, event_time, category_id, ip, event_type``.
    """
    return ingest_spool_folder(spark, log, paths).drop("file_path")


def detect_from_spool_folder(spark: SparkSession, spool_folder: str, paths: RunPaths) -> DataFrame:
    """Prompt detection on a spool folder's click table; returns the reduced log."""
    ingest_spool_folder(spark, spool_folder, paths)
    clicks = sinks.stream_sink(spark, paths.table("clicks"), SPOOL_CLICKS)
    sinks.run(detector.start_detector(clicks, RULE, paths.table("detection_log"), paths.checkpoint("detector"), "early"))
    return detector.reduce_log(read_log(spark, paths.table("detection_log"))).select(
        *detector.LOG_COLUMNS)


def relay_spool_folder(spark: SparkSession, spool_folder: str, paths: RunPaths,
                       target: topic.TopicTarget | None = None) -> DataFrame:
    """Publish every line of every new spool file to the click topic.

    A file's lines are published in the micro-batch that reads the file,
    and the file is marked done in the checkpoint only when that batch
    commits.  Returns the published messages when the target is a mirror.
    """
    target = target or topic.TopicTarget(mirror_path=paths.table("topic"))
    sinks.run(topic.publish_stream(
        spool.stream_spool(spark, spool_folder), target, paths.checkpoint("relay"),
        to_messages=lambda batch: spool.relay_messages(spool.number_lines(batch), target.topic)))
    schema = "key binary, value binary, topic string, source_file string"
    if target.mirror_path is None:
        return spark.createDataFrame([], schema)
    written = sinks.read_sink(spark, target.mirror_path, schema + ", batch_id bigint")
    return written.select("key", "value", "topic", "source_file")


def label_correction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that the archive stored too early, corrected once their detections are in.

    The first run reads both tables to their end.  The second resumes from
    its checkpoint with a clock tick, which settles the labels still open.
    The corrected archive is written beside the corrections.
    """
    paths = new_run(spark, "label_correction_stream")
    for moment in (F.timestamp_seconds(F.lit(0)), None):
        clock.record_tick(spark, paths.table("ticks"), moment)
        sinks.run(corrections.start_corrections(
            tables.stream_table(spark, folder, "click_archive"), tables.stream_table(spark, folder, "detection_log"),
            clock.recorded_clock(spark, paths.table("ticks")), paths.table("corrections"), paths.checkpoint("corrections")))
    written = sinks.read_sink(spark, paths.table("corrections"), corrections.CORRECTION).drop("batch_id")
    archive.write_by_date(archive.with_event_date(corrections.corrected(tables.click_archive(spark, folder), written)),
                          paths.table("archive"))
    return written


def ban_command_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Block and unblock commands for every ban that the topic's traffic leads to.

    The detector writes its log, and the feed streams from there; it also
    keeps the ban list.
    """
    paths = new_run(spark, "ban_command_feed")
    run_detection(spark, decoded_topic_stream(spark, folder), paths, "early")
    log = sinks.stream_sink(spark, paths.table("detection_log"), detector.LOG_SCHEMA)
    table = ban_table.BanTable(spark, paths.table("bans"))
    sinks.run(ban_feed.start_ban_feed(log, table, paths.table("commands"), paths.checkpoint("commands")))
    return ban_feed.read_commands(spark, paths.table("commands"))


def open_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that a stopped detector still holds, and which of them are over the limit."""
    paths = new_run(spark, "open_window_report")
    run_detection(spark, decoded_topic_stream(spark, folder), paths, "final", quarantine=False)
    return saved_state.open_windows(spark, paths.checkpoint("detector"), RULE.limit)


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks recovered from the topic's quarantine, as added to the click table."""
    paths = new_run(spark, "quarantine_recovery")
    position = "partition int, offset bigint, "
    sinks.run(pipeline.start_click_table(decoded_topic_stream(spark, folder), paths.table("clicks"),
                                         paths.table("quarantine"), paths.checkpoint("clicks")))
    quarantine = sinks.stream_sink(spark, paths.table("quarantine"),
                                   position + "value_text string, reason string, batch_id bigint")
    sinks.run(pipeline.start_click_table(recovery.repair(quarantine), paths.table("recovered"),
                                         paths.table("unrepaired"), paths.checkpoint("recovered")))
    written = sinks.read_sink(spark, paths.table("recovered"), position + CLICK_TABLE)
    return written.select("partition", "offset", *decode.CLICK_COLUMNS)


# SQL statements of the results of the jobs whose output is fixed.  Streams read
# the whole topic in one micro-batch, so nothing is late; final emission
# keeps windows that end at or before the final watermark.

DETECTION_STREAM_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type FROM d WHERE accepted),
wm AS (SELECT max(t) - 600 AS w FROM c)
SELECT ip, to_timestamp(t - t % 10) AS window_start, to_timestamp(t - t % 10 + 10) AS window_end,
       count(event_type) AS events_count, to_timestamp(t - t % 10 + 10) AS detection_time
FROM c GROUP BY ip, t - t % 10
HAVING count(event_type) > 20 AND t - t % 10 + 10 <= (SELECT w FROM wm)
"""

DETECTION_STREAM_EARLY_SQL = TOPIC_DETECTIONS_SQL

STREAM_REQUEST_COUNTS_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type FROM d WHERE accepted)
SELECT ip, to_timestamp(t - t % 10) AS window_start, to_timestamp(t - t % 10 + 10) AS window_end,
       count(event_type) AS events_count
FROM c GROUP BY ip, t - t % 10
"""

STREAM_CLICK_RATES_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type FROM d WHERE accepted AND event_type IS NOT NULL),
w AS (SELECT ip, t - t % 60 - 60 * k AS s, event_type FROM c, range(10) r(k))
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       (count(*) FILTER (WHERE event_type = 'click')) / 10.0 AS clicks_per_minute,
       (count(*) FILTER (WHERE event_type = 'click'))::DOUBLE / count(*) AS click_share
FROM w GROUP BY ip, s
"""

STREAM_TRANSITIONS_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, category_id FROM d WHERE accepted AND category_id IS NOT NULL),
w AS (SELECT ip, t - t % 60 - 60 * k AS s, t, category_id FROM c, range(10) r(k)),
p AS (SELECT ip, s, category_id, lag(category_id) OVER (PARTITION BY ip, s ORDER BY t, category_id) AS prev FROM w)
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 600) AS window_end,
       prev AS from_category, category_id AS to_category, count(*) AS transitions
FROM p WHERE prev IS NOT NULL GROUP BY ALL
"""

_CLOSED_EPISODES = """
WITH d AS (SELECT DISTINCT ip, detection_time AS t FROM detection_log
           WHERE ip IS NOT NULL AND detection_time IS NOT NULL),
g AS (SELECT ip, t, CASE WHEN lag(t) OVER (PARTITION BY ip ORDER BY t) + INTERVAL 600 SECOND >= t
                    THEN 0 ELSE 1 END AS new_episode FROM d),
n AS (SELECT ip, t, sum(new_episode) OVER (PARTITION BY ip ORDER BY t) AS episode FROM g),
e AS (SELECT ip, min(t) AS ban_start, max(t) + INTERVAL 600 SECOND AS ban_end, max(t) AS last_detection,
             count(*) AS detections FROM n GROUP BY ip, episode)
"""

STREAM_RELEASES_SQL = _CLOSED_EPISODES + """
SELECT ip, ban_end AS released_at, last_detection FROM e
WHERE ban_end <= (SELECT max(detection_time) - INTERVAL 600 SECOND FROM detection_log)
"""

STREAM_BAN_EPISODES_SQL = _CLOSED_EPISODES + """
SELECT ip, ban_start, ban_end, detections FROM e
WHERE ban_end <= (SELECT max(detection_time) - INTERVAL 600 SECOND FROM detection_log)
"""

TOPIC_INGEST_STREAM_SQL = TOPIC_DECODED + """
SELECT partition, "offset", event_time, category_id, ip, event_type,
       CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM d WHERE accepted
"""

LIVE_TRAFFIC_MONITOR_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type, category_id FROM d WHERE accepted),
w AS (SELECT ip, t - t % 10 + 10 AS e FROM c GROUP BY ALL HAVING count(event_type) > 20),
b AS (SELECT ip, to_timestamp(max(e) + 600) AS banned_until FROM w
      WHERE e > 1714960800 - 600 AND e <= 1714960800 GROUP BY ip),
r AS (SELECT ip, count(event_type) AS requests, count(*) FILTER (WHERE event_type = 'click') AS clicks,
             greatest(count(category_id) - 1, 0) AS transitions
      FROM c WHERE t >= 1714960800 - 600 AND t < 1714960800 GROUP BY ip)
SELECT ip, banned_until IS NOT NULL AS is_banned, banned_until, coalesce(requests, 0) AS requests,
       coalesce(clicks, 0) AS clicks, coalesce(clicks, 0) / 10.0 AS clicks_per_minute,
       coalesce(transitions, 0) AS transitions
FROM r FULL JOIN b USING (ip)
"""

LABEL_CORRECTION_STREAM_SQL = """
WITH d AS (SELECT DISTINCT ip, detection_time AS d FROM detection_log),
banned AS (SELECT DISTINCT id FROM click_archive a JOIN d ON a.ip = d.ip AND to_timestamp(time) >= d
           AND to_timestamp(time) < d + INTERVAL 600 SECOND),
r AS (SELECT a.id, ip, time, is_bot AS stored_is_bot, b.id IS NOT NULL AS is_bot
      FROM click_archive a LEFT JOIN banned b ON a.id = b.id)
FROM r WHERE stored_is_bot IS DISTINCT FROM is_bot
"""

OPEN_WINDOW_REPORT_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type FROM d WHERE accepted)
SELECT ip, to_timestamp(t - t % 10) AS window_start, count(event_type) AS requests, count(event_type) > 20 AS over_limit
FROM c WHERE t - t % 10 + 10 > (SELECT max(t) - 600 FROM c)
GROUP BY ip, t - t % 10 HAVING count(event_type) > 0
"""

BAN_COMMAND_FEED_SQL = TOPIC_DECODED + """,
c AS (SELECT ip, epoch(event_time)::BIGINT AS t, event_type FROM d WHERE accepted),
w AS (SELECT ip, t - t % 10 + 10 AS s FROM c GROUP BY ALL HAVING count(event_type) > 20),
g AS (SELECT ip, s, CASE WHEN s <= lag(s) OVER (PARTITION BY ip ORDER BY s) + 600 THEN 0 ELSE 1 END AS fresh FROM w),
n AS (SELECT ip, s, sum(fresh) OVER (PARTITION BY ip ORDER BY s) AS ban FROM g),
b AS (SELECT ip, min(s) AS s, max(s) + 600 AS e FROM n GROUP BY ip, ban)
SELECT ip, 'block' AS command, to_timestamp(s) AS command_time FROM b
UNION ALL SELECT ip, 'unblock', to_timestamp(e) FROM b
"""
