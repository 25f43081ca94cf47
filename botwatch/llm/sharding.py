"""Placement of rows on shards through a lookup table.

Every shard prefers the slots of a prime-sized table in an order of its
own.  The shards take turns, each claiming the first slot on its list that
is still free, until the table is full.  A row's key picks a slot, and the
slot names the shard.  Shards get equally many slots (to within one), and
when a shard joins or leaves, few slots change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime, well above a hundred times the number of shards in use.
SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that owns each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be a prime, at least the number of shards")
    next_slot, stride = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        next_slot.append(int.from_bytes(digest[:8], "big") % slots)
        stride.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    # Turns go by name, so the order of the list doesn't matter.
    turns = sorted(range(len(shards)), key=shards.__getitem__)
    owner, free = [-1] * slots, slots
    while free:
        for shard in turns[:free]:
            while owner[next_slot[shard]] >= 0:
                next_slot[shard] = (next_slot[shard] + stride[shard]) % slots
            owner[next_slot[shard]] = shard
            free -= 1
    return owner


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the values of ``keys``.

    Equal keys share a shard; null is a value like any other.  Columns of
    ``df`` named ``slot`` or ``shard`` are replaced.  The table has a fixed
    number of slots, so it is always small enough to broadcast, and no row
    is shuffled.
    """
    owners = ",".join(map(str, slot_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = (df.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "__owner"))
             .select("slot", F.get(names, F.col("__owner").cast("int")).alias("shard")))
    # The marker keeps null apart from an absent column in the hash.
    parts = [part for key in keys for part in (F.col(key), F.col(key).isNull())]
    keyed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*parts), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot").select(*df.drop("slot", "shard").columns, "slot", "shard")
