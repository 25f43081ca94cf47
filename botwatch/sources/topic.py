"""The click topic on the message bus, and its Parquet mirror.

On a cluster the topic is read with Spark's Kafka source.  The same
record shape (``key, value, topic, partition, offset, timestamp,
timestampType``) is also kept as a Parquet mirror, which batch jobs and
replays read; a mirror folder can be streamed with the file source.
Publishing writes to Kafka when brokers are given, else appends to a
mirror folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the topic the detector consumes.
CLICK_TOPIC = "clickstream.raw"


def read_topic(spark: SparkSession, servers: str, topic: str = CLICK_TOPIC,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic with Spark's Kafka source, from the earliest offsets.

    A new query starts at ``earliest`` so that events published before the
    detector starts are not skipped.  ``max_offsets_per_trigger`` caps each
    micro-batch.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


@dataclass(frozen=True)
class TopicTarget:
    """Where published messages go: Kafka brokers, or a Parquet mirror folder."""

    servers: str | None = None
    topic: str = CLICK_TOPIC
    mirror_path: str | None = None

    def __post_init__(self) -> None:
        if not self.servers and not self.mirror_path:
            raise ValueError("give Kafka servers or a mirror folder")


def _as_messages(messages: DataFrame, topic: str) -> DataFrame:
    cols = ["key", "value"] + [c for c in messages.columns if c not in ("key", "value", "topic")]
    return messages.select(*cols, F.lit(topic).alias("topic"))


def publish(messages: DataFrame, target: TopicTarget) -> None:
    """Publish ``key, value`` messages (extra columns go to the mirror only)."""
    if target.servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target.servers)
         .option("topic", target.topic).save())
    else:
        _as_messages(messages, target.topic).write.mode("append").parquet(target.mirror_path)


def publish_stream(records: DataFrame, target: TopicTarget, checkpoint: str,
                   trigger: dict | None = None, to_messages: Callable[[DataFrame], DataFrame] | None = None):
    """Continuously publish a streaming frame of messages; returns the query.

    ``to_messages`` turns each micro-batch of other records into messages.

    The checkpoint records which inputs were published, so each input is
    published once per successful batch; a batch is committed only after
    all of its messages were written.  A mirror folder is written through
    the micro-batch sink, which replaces a retried batch's rows instead of
    adding them again.  Without a ``trigger``, what the source holds is
    published and the query ends.
    """
    from botwatch.streaming import sinks
    prepare = to_messages or (lambda batch: batch)
    if target.servers:
        return sinks.start(records, lambda batch, batch_id: publish(prepare(batch), target), checkpoint, "append", trigger)
    sink = sinks.batch_sink(target.mirror_path, transform=lambda batch: _as_messages(prepare(batch), target.topic))
    return sinks.start(records, sink, checkpoint, "append", trigger)
