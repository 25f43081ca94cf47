"""Counts of strings in texts, added up in each task before they are shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task passes its counts on once it holds this many different strings.
HELD = 1_000_000


def tally(texts: DataFrame, keys: list[str], update: Callable[[str, Counter, Counter], None]) -> DataFrame:
    """Count strings per ``keys``: ``*keys, term, n, docs``.

    ``update(text, counts, docs)`` adds a text's strings, as UTF-8 bytes, to
    two counters.  Null texts count as empty.  All texts are read whole.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(len(keys) + 1)]
            for text, *key in zip(columns[-1], *columns[:-1]):
                update(text, *held[tuple(key)])
            if sum(len(counts) for counts, _ in held.values()) > HELD:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for key, (counts, docs) in held.items():
            terms = list(counts)
            for start in range(0, len(terms), 100_000):
                part = terms[start:start + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([value] * len(part), pa.string()) for value in key), pa.array(part, pa.binary()),
                     pa.array([counts[t] for t in part], pa.int64()), pa.array([docs[t] for t in part], pa.int64())],
                    [*keys, "term", "n", "docs"])

    schema = ", ".join([*(f"`{key}` string" for key in keys), "term binary, n bigint, docs bigint"])
    found = texts.select(*keys, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, schema)
    return (found.groupBy(*keys, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("term", F.col("term").cast("string")))
