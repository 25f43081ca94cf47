"""The archive kept by address, to look up everything that an address did.

Inside each event date the rows are ordered by address over all files, and
each file carries the range of addresses of its row groups and pages.  A
reader that asks for one address therefore skips nearly all of them.  The
rows of one busy address may fill several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators.archive import ARCHIVE_COLUMNS, with_event_date
from botwatch.schemas import ARCHIVE_ROW

DATED_ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_ROW.fields) + ", event_date date"

# Small row groups cost little here, and let readers skip more.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_by_address(archive: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write archive rows by event date, and by address inside each date."""
    (with_event_date(archive).repartitionByRange("event_date", "ip", "id")
     .sortWithinPartitions("event_date", "ip", "time")
     .write.mode("overwrite").option("parquet.block.size", row_group_bytes)
     .partitionBy("event_date").parquet(path))


def read_by_address(spark: SparkSession, path: str) -> DataFrame:
    """The archive as :func:`write_by_address` left it; filter on ``ip`` to read little of it."""
    return spark.read.schema(DATED_ROW).parquet(path)


def case_histories(archive: DataFrame, bans: DataFrame) -> DataFrame:
    """Every archived row of the addresses in ``bans``, with their ``detection_time`` as ``banned_at``."""
    banned = bans.select("ip", F.col("detection_time").alias("banned_at"))
    return archive.join(banned, "ip").select(*ARCHIVE_COLUMNS, "banned_at")
