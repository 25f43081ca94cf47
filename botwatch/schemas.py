"""Schemas of the tables the library reads and writes.

All are given explicitly; nothing is inferred from data.
"""

from pyspark.sql import types as T

# A record as a message-bus reader returns it (Spark's Kafka source shape).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One line of a spool file, with its file and 1-based line number.
SPOOL_LINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# The permanent event archive.
ARCHIVE_ROW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("time", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
])

# The append-only detection log written by detector runs.
DETECTION_LOG = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("events_count", T.LongType()),
    T.StructField("detection_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# A dump of the live ban store: one row per banned address.
BAN_STORE = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("detection_time", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "click_topic": TOPIC_RECORD,
    "spool_lines": SPOOL_LINE,
    "relayed_spool_lines": SPOOL_LINE,
    "click_archive": ARCHIVE_ROW,
    "detection_log": DETECTION_LOG,
    "ban_store": BAN_STORE,
}
