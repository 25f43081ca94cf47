"""Health of the ingest path: load, rejects, repeats, late arrivals, types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import MICROS, floor_ts, micros
from botwatch.session import run_dir, shared_dir


def ingest_rate(decoded_topic: DataFrame) -> DataFrame:
    """Load per send-time minute: ``minute_start, records, accepted,
    payload_bytes, partitions``.

    ``decoded_topic`` is :func:`botwatch.operators.decode.decode_topic`
    output keeping ``timestamp`` and ``value``.
    """
    return (decoded_topic.groupBy(floor_ts("timestamp", 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if("accepted").alias("accepted"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")
                 .alias("payload_bytes"),
                 F.count_distinct("partition").alias("partitions")))


def reject_summary(decoded_topic: DataFrame, decoded_spool: DataFrame) -> DataFrame:
    """Records and rejects per bus partition and per spool file.

    Output: ``source, container, records, rejected, reject_share``.
    """
    def summary(df: DataFrame, source: str, container) -> DataFrame:
        return (df.groupBy(container.cast("string").alias("container"))
                .agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("accepted")).alias("rejected"))
                .select(F.lit(source).alias("source"), "container", "records", "rejected",
                        (F.col("rejected") / F.col("records")).alias("reject_share")))
    return summary(decoded_topic, "click_topic", F.col("partition")).unionByName(
        summary(decoded_spool, "spool_lines", F.col("file_path")))


def repeated_payloads(topic: DataFrame) -> DataFrame:
    """Payloads delivered more than once, compared as exact bytes.

    The few partitions of a topic are gathered as a set, so each payload is
    shuffled once.  Output: ``value_text, copies, partitions, first_sent,
    last_sent``.
    """
    return (topic.where(F.col("value").isNotNull()).groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.size(F.collect_set("partition")).cast("bigint").alias("partitions"),
                 F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"))
            .where(F.col("copies") >= 2)
            .select(F.col("value").cast("string").alias("value_text"), "copies", "partitions",
                    "first_sent", "last_sent"))


def event_type_profile(clicks: DataFrame) -> DataFrame:
    """Records and distinct addresses per exact event type (null its own group).

    Output: ``event_type, records, ips, is_request``.
    """
    per_ip = clicks.groupBy("event_type", "ip").agg(F.count(F.lit(1)).alias("n"))
    return (per_ip.groupBy("event_type")
            .agg(F.sum("n").cast("bigint").alias("records"),
                 F.count("ip").alias("ips"))
            .withColumn("is_request", F.col("event_type").isNotNull()))


def late_arrivals(decoded_topic: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Accepted records that arrived more than the lateness behind the newest
    event already delivered.

    Records are delivered in the order ``(timestamp, partition, offset)``.
    A prefix maximum over one row per send second gives the newest event of
    all earlier seconds, which settles most records.  Only a second that
    itself brings a newer event, far enough ahead of its oldest, is looked
    into: there, the first record of each newer event time is compared with
    the late ones.  No step sorts the topic, and a busy second is spread over
    tasks.

    ``decoded_topic`` must keep ``timestamp``.  Output: ``partition, offset,
    ip, event_time, send_time, lag_seconds``.
    """
    spark = decoded_topic.sparkSession
    folder = run_dir(spark, "late_arrivals")
    # Written once, so the payloads are parsed once.  Records without a send time count as the first.
    (decoded_topic.where("accepted")
     .select("timestamp", "partition", "offset", "ip", "event_time", F.unix_seconds("event_time").alias("_t"),
             F.coalesce(F.unix_seconds("timestamp"), F.lit(-2 ** 62)).alias("_sent"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    before = Window.orderBy("_sent").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (rows.groupBy("_sent").agg(F.max("_t").alias("_newest"), F.min("_t").alias("_oldest"))
               .withColumn("_earlier", F.max("_newest").over(before)))
    newer = F.col("_earlier").isNull() | (F.col("_t") > F.col("_earlier"))
    place = F.struct("timestamp", "partition", "offset")
    risers = (rows.join(seconds.where(F.col("_newest") - F.col("_oldest") > lateness_seconds), "_sent").where(newer)
              .groupBy("_sent", "_t").agg(F.min(place).alias("first"))
              .groupBy("_sent").agg(F.collect_list(F.struct("first", F.col("_t").alias("t"))).alias("_risers")))
    passed = F.array_max(F.transform(F.filter("_risers", lambda r: r["first"] < place), lambda r: r["t"]))
    behind = F.greatest("_earlier", "_newest") - F.col("_t") > lateness_seconds
    late = (rows.join(seconds, "_sent").where(behind).join(risers, "_sent", "left")
            .withColumn("_lag", F.greatest("_earlier", passed) - F.col("_t")).where(F.col("_lag") > lateness_seconds))
    return late.select("partition", "offset", "ip", "event_time", F.col("timestamp").alias("send_time"),
                       F.col("_lag").cast("bigint").alias("lag_seconds"))


def late_drops(decoded_topic: DataFrame, lateness_seconds: int = 600, batch_seconds: int = 60,
               window_seconds: int = 10) -> DataFrame:
    """Records a watermarked detector drops when the topic is replayed in
    send-time micro-batches of ``batch_seconds``.

    Before batch ``k`` the watermark is the newest accepted event time of
    the batches before ``k`` minus the lateness; an accepted record is
    dropped when its window ends at or before that watermark.  Batch
    maxima form a small table (one row per batch) whose prefix maximum is
    attached to the records by a join on the batch number.  The decoded
    columns are materialised once, so the topic is parsed once.

    ``decoded_topic`` must keep ``timestamp``.  Output: ``ip, window_start,
    dropped, dropped_requests``.
    """
    b_us = batch_seconds * MICROS
    shared_dir(decoded_topic.sparkSession)
    # The few decoded columns both branches need are written once (a
    # reliable checkpoint), so the payloads are parsed once.
    rows = (decoded_topic.where("accepted")
            .select("ip", "event_type", F.floor(micros("timestamp") / b_us).alias("_k"),
                    F.unix_seconds("event_time").alias("_t"))
            .checkpoint())
    per_batch = rows.groupBy("_k").agg(F.max("_t").alias("_m"))
    before = Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("_k", (F.max("_m").over(before) - lateness_seconds).alias("_wm"))
    start = F.col("_t") - F.pmod("_t", F.lit(window_seconds))
    dropped = (rows.join(marks, "_k").where(start + window_seconds <= F.col("_wm"))
               .groupBy("ip", start.alias("_s"))
               .agg(F.count(F.lit(1)).alias("dropped"), F.count("event_type").alias("dropped_requests")))
    return dropped.select("ip", F.timestamp_seconds("_s").alias("window_start"), "dropped",
                          "dropped_requests")
