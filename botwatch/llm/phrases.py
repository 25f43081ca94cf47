"""Phrases whose words belong together, found by growing them word by word.

A phrase is no more frequent than its parts.  So texts are read four times:
for words, for pairs of frequent words, for triples of frequent pairs, and
for phrases made of what was frequent.  Most pairs and triples are rare, so
only hashes of them are counted, and phrases as text at the end.  What is
frequent goes to the tasks as a filter of fixed size, which may let others
through but never loses one.

Scores are then settled best first.  A phrase that begins with P scores at
most ``1000 * n / f(P)``, whatever follows.  Pairs are scored first.  After
that a phrase is grown by one word only where that bound reaches the score
that the language's last place has so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from botwatch.llm import words
from botwatch.llm.tallies import tally
from botwatch.session import run_dir

LONGEST = 5

# Whatever ends a piece becomes a full stop.
_MARKS = bytes(b"."[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))

# A filter has 2^27 bits, 16 MB, in blocks of 2^16.
FILTER_BITS = 27
BLOCK_BITS = 16


def pieces(text: str) -> list[bytes]:
    """The lower-case words of a text, with a full stop between its pieces."""
    return text.encode().lower().translate(_MARKS).replace(b".", b" . ").split()


def _hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _places(hashes: np.ndarray) -> pd.DataFrame:
    """The upper halves of 64-bit hashes, as signed numbers."""
    return pd.DataFrame({"place": (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)})


def _filter(places: DataFrame) -> np.ndarray:
    """A filter that lets all hashes through whose upper half is in ``places``."""
    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(2 ** BLOCK_BITS, np.uint8)
        bits[rows["place"].to_numpy() % 2 ** BLOCK_BITS] = 1
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    places = places.select(F.shiftrightunsigned("place", 32 - FILTER_BITS).alias("place")).distinct()
    blocks = places.groupBy((F.shiftright("place", BLOCK_BITS)).alias("block")).applyInPandas(block, "block int, bits binary")
    bits = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
    length = 2 ** (BLOCK_BITS - 3)
    for row in blocks.collect():
        bits[row.block * length:(row.block + 1) * length] = np.frombuffer(row.bits, np.uint8)
    return bits


def frequent_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A filter that lets all ``phrases`` (column ``term``) of ``size`` words through."""
    def place(batches):
        for batch in batches:
            hashes = [words.runs(_hashes(term.encode().split(b" ")), size)[0] for term in batch["term"]]
            yield _places(np.array(hashes, np.uint64))

    return _filter(phrases.select("term").mapInPandas(place, "place int"))


def frequent_runs(docs: DataFrame, least: int, size: int, shorter: Broadcast) -> np.ndarray:
    """A filter that lets all runs of ``size`` words through that occur ``least`` times.

    ``shorter`` is the filter for runs of one word less.  Runs are counted
    by half of their hash, in all languages together, so rare ones are never
    shuffled as text.
    """
    def found(text: str) -> np.ndarray:
        hashes = _hashes(pieces(text))
        if len(hashes) < size:
            return hashes[:0]
        inside = _passes(shorter.value, words.runs(hashes, size - 1))
        return words.runs(hashes, size)[inside[:-1] & inside[1:]]

    def place(batches):
        for batch in batches:
            yield _places(np.concatenate([found(text) for text in batch["text"]]))

    places = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(place, "place int")
    return _filter(places.groupBy("place").count().where(F.col("count") >= least))


def _add_words(text, counts, docs) -> None:
    counts.update(pieces(text))


def count_phrases(docs: DataFrame, least: int, stored) -> DataFrame:
    """All words and phrases that occur ``least`` times in their language: ``lang, term, n, size``."""
    context = docs.sparkSession.sparkContext
    all_words = stored(tally(docs, ["lang"], _add_words).where(F.col("term") != ".").drop("docs"), "words")
    frequent_words = all_words.where(F.col("n") >= least)
    known = context.broadcast(frequent_filter(frequent_words, 1))
    pairs = context.broadcast(frequent_runs(docs, least, 2, known))
    triples = context.broadcast(frequent_runs(docs, least, 3, pairs))

    def add_phrases(text, counts, docs) -> None:
        found = pieces(text)
        if len(found) < 2:
            return
        hashes = _hashes(found)
        paired = _passes(pairs.value, words.runs(hashes, 2))
        counts.update([b" ".join(found[i:i + 2]) for i in np.flatnonzero(paired).tolist()])
        if len(found) < 3:
            return
        grown = linked = _passes(triples.value, words.runs(hashes, 3))
        for size in range(3, LONGEST + 1):
            counts.update([b" ".join(found[i:i + size]) for i in np.flatnonzero(grown).tolist()])
            grown = grown[:-1] & linked[size - 2:]

    phrases = stored(tally(docs, ["lang"], add_phrases).where((F.col("n") >= least) & ~F.contains("term", F.lit(".")))
                     .drop("docs"), "several_words")
    counted = frequent_words.unionByName(phrases)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    return counted.withColumn("size", F.size(F.split("term", " "))), totals


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("term", " "), first, length), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l, r, score`` of each phrase's lowest-scoring cut."""
    size = F.col("size")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left", _part(1, F.col("cut"))).withColumn("right", _part(F.col("cut") + 1, size - F.col("cut")))
    sides = [counts.select("lang", F.col("term").alias(side), F.col("n").alias(count)) for side, count in (("left", "l"), ("right", "r"))]
    # Products may pass 64 bits.
    top = F.col("n").cast("decimal(16,0)") * F.col("all_words").cast("decimal(18,0)") * F.lit(1000).cast("decimal(4,0)")
    score = F.call_function("div", top, F.col("l").cast("decimal(18,0)") * F.col("r").cast("decimal(18,0)"))
    found = cuts.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).withColumn("score", score)
    return (found.groupBy("lang", "term", "n", "size", "all_words")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "term", "n", "size", "all_words", "best.l", "best.r", "best.score"))


def collocations(docs: DataFrame, least: int = 100, places: int = 2000) -> DataFrame:
    """The best phrases of two to five words in each language.

    ``docs`` needs ``lang, text``; a null language is ``und``, a null text
    empty, other columns are ignored, and repeated rows count each time.
    Only A-Z are lower-cased.  A phrase needs ``least`` occurrences.  It
    is left out if a longer one holds it each time.  Output: ``lang, rank,
    phrase, a, l, r, n, score``; equal scores are ordered by ``a``, then by
    phrase.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = count_phrases(docs, least, stored)
    size = F.col("size")
    held = counts.where(size > 2).select("lang", "n", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("term"))
    free = counts.where(size > 1).join(held.distinct(), ["lang", "term", "n"], "left_anti")
    phrases = stored(free.join(totals, "lang"), "phrases")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "term")
    ranked = lambda scored: scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    best = stored(ranked(_scored(phrases.where(size == 2), counts)), "best_2")
    for length in range(3, LONGEST + 1):
        last = best.where(F.col("rank") == places).select("lang", F.col("score").alias("last"))
        begin = counts.where(size == length - 1).select("lang", F.col("term").alias("begin"), F.col("n").alias("begin_n"))
        bound = F.floor(F.col("all_words") * 1000 / F.col("begin_n"))
        grown = (phrases.where(size == length).withColumn("begin", _part(1, size - 1)).join(begin, ["lang", "begin"])
                 .join(last, "lang", "left").where(F.col("last").isNull() | (bound >= F.col("last"))))
        best = stored(ranked(best.drop("rank").unionByName(_scored(grown.select(*phrases.columns), counts))), f"best_{length}")
    return best.select("lang", "rank", F.col("term").alias("phrase"), F.col("n").alias("a"), "l", "r",
                       F.col("all_words").alias("n"), "score")
