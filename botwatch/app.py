"""The live detector as a deployable job.

Reads the click topic (Kafka, or a Parquet mirror folder of the same
record shape), decodes each record once into a table, and streams from
there side by side:

* the rate-limit detector, appending detections to the detection log;
* the archiver, labelling every accepted event against the bans committed
  so far and appending it to the date-partitioned archive;
* the quarantine of records that cannot be decoded;
* the monitor: the current ban list, click rates and category transitions.

Every query keeps its own checkpoint under the tables folder, so a
restarted job resumes where it stopped, and every sink overwrites the
partition of its micro-batch id, so a retried batch changes nothing.

Run with ``spark-submit botwatch/app.py --servers host:9092 --tables
/shared/botwatch`` (the package on the driver's path) or ``python -m
botwatch.app`` with the same arguments.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from botwatch.operators import decode
from botwatch.session import apply_settings
from botwatch.settings import DetectionRule
from botwatch.sources import tables, topic
from botwatch.streaming import detector, monitor, pipeline, sinks


@dataclass(frozen=True)
class AppTables:
    """Where the live job keeps its tables and checkpoints."""

    root: str

    @property
    def decoded(self) -> str:
        return f"{self.root}/decoded"

    @property
    def detection_log(self) -> str:
        return f"{self.root}/detection_log"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def monitor(self) -> str:
        return f"{self.root}/monitor"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def logged_bans(path: str):
    """The detection log's ``ip, detection_time`` rows in ``(since, until]``,
    reread on every call."""
    def rows(spark: SparkSession, since: int, until: int) -> DataFrame:
        return detector.read_log_between(spark, path, since, until).select("ip", "detection_time")
    return rows


def start(records, out: AppTables, rule: DetectionRule = DetectionRule(), emit: str = "early",
          clock: str = "event", label: str = "history", trigger: dict | None = None) -> list:
    """Start the decoder, the detector, the archiver with the quarantine, and the monitor.

    Returns their query handles.  ``records`` is a function returning a
    streaming DataFrame of topic records.  With an ``availableNow`` trigger
    everything is decoded before the other queries start.  ``label`` is
    ``history`` (a ban covered the event's time) or ``snapshot`` (the
    address is banned at the batch's median event time).
    """
    source = decode.decode_topic(records(), keep=("topic", "timestamp"))
    decoder = pipeline.start_landing(source, out.decoded, out.checkpoint("decoded"), trigger)
    if trigger is None or "availableNow" in trigger:
        sinks.run(decoder)

    def decoded() -> DataFrame:
        return pipeline.landed(source, out.decoded)

    clicks = decoded().where("accepted").select("partition", "offset", *decode.CLICK_COLUMNS)
    bans_of = logged_bans(out.detection_log)
    labeller = (pipeline.history_labeller(bans_of, 600) if label == "history"
                else pipeline.snapshot_labeller(bans_of, 600))
    return [
        decoder,
        detector.start_detector(clicks, rule, out.detection_log, out.checkpoint("detector"),
                                emit, clock, trigger),
        pipeline.start_archiver(decoded(), labeller, out.archive, out.checkpoint("archive"),
                                out.quarantine, trigger=trigger),
        monitor.start_monitor(decoded(), out.monitor, out.checkpoint("monitor"), rule, trigger=trigger),
    ]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--mirror", help="folder of Parquet topic records to stream instead")
    parser.add_argument("--topic", default=topic.CLICK_TOPIC)
    parser.add_argument("--tables", required=True, help="shared folder for tables and checkpoints")
    parser.add_argument("--window", type=int, default=10, help="window length in seconds")
    parser.add_argument("--slide", type=int, default=None, help="window slide in seconds")
    parser.add_argument("--limit", type=int, default=20, help="requests allowed per window")
    parser.add_argument("--lateness", type=int, default=600, help="watermark delay in seconds")
    parser.add_argument("--emit", choices=["early", "final"], default="early")
    parser.add_argument("--clock", choices=["event", "processing"], default="event")
    parser.add_argument("--label", choices=["history", "snapshot"], default="history")
    parser.add_argument("--trigger", default="10 seconds", help="processing-time trigger interval")
    parser.add_argument("--max-offsets", type=int, default=None, help="records per micro-batch cap")
    parser.add_argument("--available-now", action="store_true",
                        help="process what the source holds now, then stop (a backfill)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("botwatch-detector").getOrCreate()
    apply_settings(spark)
    if args.servers:
        records = lambda: topic.read_topic(spark, args.servers, args.topic,
                                           max_offsets_per_trigger=args.max_offsets)
    else:
        records = lambda: tables.stream_folder(spark, args.mirror, "click_topic")
    rule = DetectionRule(args.window, args.slide, args.limit, args.lateness)
    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.trigger}
    queries = start(records, AppTables(args.tables.rstrip("/")), rule, args.emit, args.clock,
                    args.label, trigger)
    if args.available_now:
        for q in queries:
            sinks.run(q)
        return
    # A live job runs until one of its queries stops; the others are then
    # stopped too, so a failure ends the whole job instead of leaving half
    # of it running.
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.id} failed: {q.exception()}")


if __name__ == "__main__":
    main()
