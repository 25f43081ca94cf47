"""The live ban list as one table, with one row for each banned address.

Rows lie in buckets by a hash of the address.  An update writes only the
buckets that it changes, and then a manifest that names the newest copy of
every bucket.  The manifest is what counts: readers see the list as it was
until a new one is complete, and an update that stopped half-way is done
again from the list before it.  Keep one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources import files

ROW = "ip string, banned_from timestamp, banned_until timestamp"
MANIFEST = "bucket int, version bigint"


class BanTable:
    """A ban list under ``root``.

    Copies of buckets that this object wrote are deleted once two newer
    manifests don't need them, so a reader has the length of one update to
    finish.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark, self.root, self.buckets = spark, root, buckets
        self._own: set[tuple[int, int]] = set()
        self._before: set[tuple[int, int]] = set()

    def _manifest(self, below: int | None = None) -> dict[int, int]:
        """The version that holds each bucket, by the newest manifest (older than ``below``)."""
        done = [int(p.getParent().getName()) for p in files.matching(self.spark, f"{self.root}/manifest/*/_SUCCESS")]
        done = [version for version in done if below is None or version < below]
        if not done:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest/{max(done)}").collect()
        return {row.bucket: row.version for row in rows}

    def _read(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], ROW)
        return self.spark.read.schema(ROW).parquet(*(self._copy(b, v) for b, v in places.items()))

    def _copy(self, bucket: int, version: int) -> str:
        return f"{self.root}/data/{version}/bucket={bucket}"

    def read(self) -> DataFrame:
        """The current list: ``ip, banned_from, banned_until``."""
        return self._read(self._manifest())

    def update(self, changes: DataFrame, version: int) -> int:
        """Put or remove addresses; returns how many buckets were written.

        ``changes`` has one row for each address, in the list's columns; a
        null ``banned_until`` removes it.  Versions grow; repeating one does
        it again from the list before it.
        """
        places = self._manifest(below=version)
        changes = changes.withColumn("bucket", F.pmod(F.xxhash64("ip"), F.lit(self.buckets)).cast("int")).persist()
        try:
            touched = {row.bucket for row in changes.select("bucket").distinct().collect()}
            kept = (self._read({b: v for b, v in places.items() if b in touched})
                    .join(changes.select("ip"), "ip", "left_anti")
                    .withColumn("bucket", F.pmod(F.xxhash64("ip"), F.lit(self.buckets)).cast("int")))
            (kept.unionByName(changes.where(F.col("banned_until").isNotNull())).repartition("bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket")
             .parquet(f"{self.root}/data/{version}"))
        finally:
            changes.unpersist()
        written = {int(p.getName().partition("=")[2])
                   for p in files.matching(self.spark, f"{self.root}/data/{version}/bucket=*")}
        places = {b: v for b, v in places.items() if b not in touched} | dict.fromkeys(written, version)
        (self.spark.createDataFrame(sorted(places.items()), MANIFEST).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/manifest/{version}"))
        self._forget(set(places.items()), {(b, version) for b in written})
        return len(touched)

    def _forget(self, current: set[tuple[int, int]], written: set[tuple[int, int]]) -> None:
        self._own |= written
        for bucket, version in self._own - current - self._before:
            files.delete_folder(self.spark, self._copy(bucket, version))
        self._own &= current | self._before
        self._before = current
