"""Log files are read in blocks, with the line numbers and text of a whole-file read."""

from __future__ import annotations

from botwatch.sources import spool
from botwatch.streaming import sinks

BLOCK = "spark.sql.files.maxPartitionBytes"


def whole_file(content: bytes) -> list[tuple[int, bytes]]:
    lines = content.split(b"\n")
    if not lines[-1]:
        lines.pop()
    return list(enumerate(lines, 1))


def numbered(spark, folder) -> dict[str, list[tuple[int, bytes]]]:
    found: dict[str, list] = {}
    for row in spool.read_spool(spark, str(folder)).selectExpr("file_path", "line_no", "cast(value AS binary) v").collect():
        found.setdefault(row.file_path.rsplit("/", 1)[1], []).append((row.line_no, bytes(row.v)))
    return {name: sorted(rows) for name, rows in found.items()}


def test_odd_files(spark, tmp_path):
    mark = b"\xef\xbb\xbf"
    contents = {"mark": mark + b"a\r\n\n\rb\n", "mark_and_open_end": mark + b"a\nb", "open_end": b"a\nb", "blank": b"\n\n",
                "mark_and_blank": mark + b"\nq\n", "not_utf8": b"\xff\xc3\nx\n", "mark_later": b"a\n" + mark + b"b\n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert numbered(spark, tmp_path) == {name: whole_file(content) for name, content in contents.items()}


def test_large_file_is_shared_by_tasks(spark, tmp_path):
    content = b"\xef\xbb\xbf" + b"".join(b"%d %s\r\n" % (i, b"x" * (i % 97)) for i in range(20000)) + b"\n" * 5000 + b"end"
    (tmp_path / "large").write_bytes(content)
    before = spark.conf.get(BLOCK)
    spark.conf.set(BLOCK, len(content) // 10)
    try:
        lines = spool.read_spool(spark, str(tmp_path))
        assert spark.read.option("lineSep", "\n").text(str(tmp_path)).rdd.getNumPartitions() >= 8
        assert numbered(spark, tmp_path) == {"large": whole_file(content)}
        assert lines.count() == content.count(b"\n") + 1
    finally:
        spark.conf.set(BLOCK, before)


def test_lines_stay_in_the_task_that_reads_them(spark, tmp_path):
    (tmp_path / "large").write_bytes(b"a line\n" * 20000)
    with sinks.query_settings(spark, {BLOCK: "14000", "spark.sql.autoBroadcastJoinThreshold": "-1",
                                      "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        blocks = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
        lines = spool.read_spool(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() == blocks > 8
        assert lines.count() == 20000
