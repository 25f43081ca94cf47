"""Spool directories and large logs: text files with one event per line.

Files are read in blocks, so several tasks share a large one.  Spark's
reader tells which block a line comes from, but not its number, and it
leaves out a byte-order mark at the start of a file.  :func:`number_lines`
restores both from the lines and bytes of each block.  Lines end at line
feeds only; carriage returns stay in the text, and decoding decides about
them.  A compressed file is a single block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.sources.topic import CLICK_TOPIC

BYTE_ORDER_MARK = "\ufeff"
BLOCK = ["file_path", "block_start"]


def _placed(lines: DataFrame) -> DataFrame:
    return lines.select("value", F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block_start"),
                        F.col("_metadata.file_size").alias("file_size"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Placed lines (``value, file_path, block_start, file_size``) as ``file_path, line_no, value``.

    The text is read twice, the first time to count; only one row for each
    block is shuffled.  Numbers start at 1 in each file.  A final line feed
    ends the last line rather than starting an empty one, and a file that
    holds nothing but a byte-order mark has no lines.
    """
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy(*BLOCK).agg(
        F.min("_row").alias("first"), F.count(F.lit(1)).alias("lines"), F.max("file_size").alias("file_size"),
        F.sum(F.octet_length("value") + 1).alias("bytes"))
    file = Window.partitionBy("file_path")
    earlier = F.sum("lines").over(file.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1))
    # The last line may lack its line feed; a mark is three bytes long.
    marked = F.col("file_size") - F.sum("bytes").over(file) >= 2
    starts = blocks.select(*BLOCK, (F.coalesce(earlier, F.lit(0)) + 1 - F.col("first")).alias("_shift"),
                           marked.alias("_marked"))
    line_no = F.col("_row") + F.col("_shift")
    text = F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return rows.join(F.broadcast(starts), BLOCK).select("file_path", line_no.alias("line_no"), text.alias("value"))


def _reader(reader, glob: str | None):
    reader = reader.format("text").option("lineSep", "\n")
    return reader.option("pathGlobFilter", glob) if glob else reader


def read_spool(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line of every file in a folder: ``file_path, line_no, value``."""
    return number_lines(_placed(_reader(spark.read, glob).option("recursiveFileLookup", "true").load(folder)))


def stream_spool(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Stream the lines of new files; :func:`number_lines` completes each micro-batch."""
    reader = _reader(spark.readStream, glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _placed(reader.load(folder))


def write_click_log(records: DataFrame, folder: str) -> None:
    """Write wire records (column ``value``) as JSON-lines text files."""
    records.select("value").write.mode("overwrite").text(folder)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON-lines files whose line numbers don't matter.

    Output: ``file_path, line_no`` (null), ``value``.
    """
    return (spark.read.text(folder)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.lit(None).cast("bigint").alias("line_no"), "value"))


def relay_messages(lines: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Spool lines as bus messages: ``key`` (null), ``value`` (the line's exact
    UTF-8 bytes, no newline added), ``topic``, ``source_file``."""
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.encode("value", "UTF-8").alias("value"),
                        F.lit(topic).alias("topic"),
                        F.col("file_path").alias("source_file"))
