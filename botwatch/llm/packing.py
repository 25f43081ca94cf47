"""Packing of tokenized documents into training sequences of fixed length.

Piece lengths are whole numbers up to the capacity, so how to pack depends
only on how many pieces have each length: a table of at most ``capacity``
counts, however large the corpus.  From it, ``fillings`` plans the
sequences by best-two-fit; the pieces of each length are then numbered and
take their places in the planned sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm import tokens
from botwatch.session import run_dir, stored

CAPACITY = 1024


def cut_points(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; if it is cut, all but the first are full."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, rank_path: str, end_token: int, capacity: int = CAPACITY,
                 special: tuple[tuple[str, int], ...] = (), key: str = "doc_id", text: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Each document's tokens, then ``end_token``, in pieces of at most ``capacity``.

    Columns: ``key, piece, start, length, ids_crc32, nth, part`` and, with
    ``keep_ids``, ``ids``.  A null text counts as empty: its one piece holds
    the end token.  ``part`` numbers the task that made the piece, and
    ``nth`` the pieces of the same length that it made, from 0.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(tokens.read_file(rank_path))
    end = np.array([end_token], dtype="<u4").tobytes()
    shape = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint, nth: bigint, ids: binary>>"

    @F.pandas_udf(shape)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, made = tokens.encoder(rank_file.value, special).encode, Counter()

        def number(length: int) -> int:
            made[length] += 1
            return made[length] - 1

        def of(text: str) -> list[dict]:
            ids = encode(text) + end
            cuts = [(start, length, ids[4 * start:4 * (start + length)])
                    for start, length in cut_points(len(ids) // 4, capacity)]
            return [{"piece": i, "start": start, "length": length, "ids_crc32": zlib.crc32(part),
                     "nth": number(length), "ids": part if keep_ids else None} for i, (start, length, part) in enumerate(cuts)]

        for texts in batches:
            yield texts.map(of)

    fields = ["piece", "start", "length", "ids_crc32", "nth", *["ids"] * keep_ids]
    return (docs.select(F.col(key), F.explode(pieces(F.coalesce(F.col(text), F.lit("")))).alias("__piece"))
            .select(key, *(F.col(f"__piece.{f}").alias(f) for f in fields), F.spark_partition_id().alias("part")))


def fillings(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Lengths to put into one sequence, with how many sequences are filled so.

    Each sequence takes the longest piece left that fits, again and again.
    If a gap remains, its shortest piece makes way for two pieces that
    together fill the gap better.  The same filling is used for as long as
    the pieces last.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        free, chosen, gap = left.copy(), [], capacity
        while True:
            fitting = np.flatnonzero(free[:gap + 1])
            if not fitting.size:
                break
            chosen.append(int(fitting[-1]))
            free[chosen[-1]] -= 1
            gap -= chosen[-1]
        if gap:
            pair = _best_pair(free, lengths, gap + chosen[-1])
            if sum(pair) > chosen[-1]:
                chosen[-1:] = pair
        used, times = np.unique(chosen, return_counts=True)
        repeats = int((left[used] // times).min())
        left[used] -= times * repeats
        plan.append((chosen, repeats))
    return plan


def _best_pair(free: np.ndarray, lengths: np.ndarray, gap: int) -> list[int]:
    """The two lengths among the free pieces that fill ``gap`` best, or none."""
    there = lengths[:gap][free[:gap] > 0]
    if not there.size:
        return []
    # For each length, the longest partner that still fits beside it.
    partner = np.searchsorted(there, gap - there, "right") - 1
    same = (partner >= 0) & (there[partner] == there) & (free[there] < 2)
    partner = partner - same
    total = np.where(partner >= 0, there + there[partner], 0)
    best = int(total.argmax())
    return sorted((int(there[best]), int(there[partner[best]])), reverse=True) if total[best] else []


def _places(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: from the ``rank``-th one on, into
    the sequences from ``sequence`` on, at ``offset``."""
    rows, sequence, taken = [], 0, {}
    for chosen, repeats in plan:
        offset = 0
        for length in chosen:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + repeats
            offset += length
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place ``pieces`` into as few sequences as best-two-fit finds.

    Needs ``length`` (1 to ``capacity``), ``part`` and ``nth`` as
    ``token_pieces`` gives them; every other column is carried along.  Adds
    ``sequence_id`` and ``offset``: pieces of a sequence follow each other
    without gaps from 0.  The pieces are written to the shared folder
    first, so that counting and placing see the same rows.  They are placed
    where they lie: only the counts are shuffled.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "pack")
    pieces = stored(pieces, f"{folder}/pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("__n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(fillings(counts, capacity)))

    # Number the pieces of each length: those of earlier tasks come first.
    earlier = (Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = by_part.select("length", "part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    # Written first, the counts have a known size; if they are few, Spark leaves the pieces where they are.
    ranked = (pieces.join(stored(before, f"{folder}/before"), ["length", "part"])
              .withColumn("__rank", F.col("nth") + F.col("__before")))

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = places.value
        # One sorted key for (length, rank); ranks stay far below 2^48.
        starts = (table["length"].to_numpy(np.int64) << 48) + table["rank"].to_numpy(np.int64)
        row = np.searchsorted(starts, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        found = table.iloc[row]
        return pd.DataFrame({"sequence_id": found["sequence"].to_numpy() + rank.to_numpy() - found["rank"].to_numpy(),
                             "offset": found["offset"].to_numpy()})

    return (ranked.withColumn("__place", place("length", "__rank"))
            .select(*(c for c in pieces.columns if c not in ("part", "nth")), "__place.sequence_id", "__place.offset"))


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The packed sequences themselves: ``sequence_id, n_tokens, doc_ids, ids``.

    ``ids`` are the token ids of the pieces in order, little-endian
    unsigned 32-bit; ``doc_ids`` names the document of each piece.
    """
    piece = F.struct("offset", F.col(key).alias("doc_id"), "ids")
    return (packed.groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(piece)).alias("__pieces"))
            .select("sequence_id", "n_tokens", F.col("__pieces.doc_id").alias("doc_ids"),
                    F.unhex(F.array_join(F.transform("__pieces", lambda p: F.hex(p["ids"])), "")).alias("ids")))
