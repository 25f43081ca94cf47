"""A small filter of the banned addresses that a gatekeeper holds in memory.

It is a Bloom filter: a banned address is always blocked, another one
rarely.  Addresses are dealt to shards by their CRC-32, so that no shard
outgrows a task.  The SHA-256 of the address's UTF-8 bytes gives eight
big-endian 32-bit numbers; modulo the shard's number of bits they are the
bits that a banned address sets.

The filter is stored as text that any language can read, one line for each
shard: ``shards shard bits``, with the bits in Base64, lowest bit of each
byte first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASHES = 8
BITS_PER_ADDRESS = 11
SHARD_ADDRESSES = 65536


def _shard(ip: Column, shards: Column) -> Column:
    return F.pmod(F.crc32(F.encode(ip, "UTF-8")), shards)


def _places(ip: Column, bits: Column) -> Column:
    """The bits of an address in a shard of ``bits`` bits."""
    digest = F.sha2(F.encode(ip, "UTF-8"), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") % bits for i in range(HASHES)))


def build_filter(banned: DataFrame) -> DataFrame:
    """The filter of the addresses ``ip``, one row for each shard: ``shards, shard, bits``.

    It depends only on the set of addresses.  An empty list gives no row,
    which blocks nobody.
    """
    banned = banned.where(F.col("ip").isNotNull()).select("ip").distinct()
    shards = max(-(-banned.count() // SHARD_ADDRESSES), 1)
    dealt = banned.select("ip", F.lit(shards).alias("shards"), _shard(F.col("ip"), F.lit(shards)).alias("shard"))
    # Whole bytes, at least eight.
    sizes = (dealt.groupBy("shards", "shard")
             .agg((F.ceil(F.count(F.lit(1)) * BITS_PER_ADDRESS / 8) + 8).alias("bytes")))
    place = F.explode(_places(F.col("ip"), F.col("bytes") * 8))
    set_bits = (dealt.join(sizes, ["shards", "shard"]).select("shards", "shard", place.alias("place"))
                .select("shards", "shard", F.floor(F.col("place") / 8).alias("byte"),
                        F.call_function("shiftleft", F.lit(1), (F.col("place") % 8).cast("int")).alias("value")))
    clear = sizes.select("shards", "shard", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1)).alias("byte"),
                         F.lit(0).alias("value"))
    values = set_bits.unionByName(clear).groupBy("shards", "shard", "byte").agg(F.bit_or("value").alias("value"))
    in_order = F.array_sort(F.collect_list(F.struct("byte", F.lpad(F.hex("value"), 2, "0").alias("hex"))))
    return (values.groupBy("shards", "shard")
            .agg(F.unhex(F.array_join(F.transform(in_order, lambda b: b["hex"]), "")).alias("bits")))


def write_filter(shards: DataFrame, path: str) -> None:
    lines = F.concat_ws(" ", "shards", "shard", F.regexp_replace(F.base64("bits"), r"\s", ""))
    shards.select(lines.alias("value")).write.mode("overwrite").text(path)


def read_filter(spark: SparkSession, path: str) -> DataFrame:
    part = F.split("value", " ")
    return spark.read.text(path).select(part[0].cast("bigint").alias("shards"), part[1].cast("bigint").alias("shard"),
                                        F.unbase64(part[2]).alias("bits"))


def blocked(addresses: DataFrame, shards: DataFrame, flag: str = "is_blocked") -> DataFrame:
    """Add what the filter says of each ``ip``; a null address is not blocked."""
    count = shards.agg(F.max("shards")).first()[0] or 1
    asked = addresses.withColumn("_shard", _shard(F.col("ip"), F.lit(count)))
    found = asked.join(shards.select(F.col("shard").alias("_shard"), F.col("bits").alias("_bits")), "_shard", "left")

    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.call_function("shiftright", byte.cast("int"), (place % 8).cast("int")).bitwiseAND(1) == 1

    places = _places(F.col("ip"), F.octet_length("_bits") * 8)
    return (found.withColumn(flag, F.coalesce(F.forall(places, is_set), F.lit(False)))
            .drop("_shard", "_bits"))
