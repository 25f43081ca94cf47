"""Stable row ids.

Identical events are legitimate, so a content hash cannot identify a
record.  Ids are derived from the record's source position instead
(topic, partition and offset, or file and line), which makes them unique
and identical on every rerun, so a retried batch overwrites rather than
duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_id(*parts: Column) -> Column:
    """A UUID-shaped id from the SHA-256 of a record's source position."""
    h = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
