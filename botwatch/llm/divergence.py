"""How far the sources of each language differ in the words they use.

Every source gets a smoothed share of each kept term.  The distance of two
sources is the sum of the differences over all kept terms, although most
terms occur in few sources.  So the terms are dealt to blocks, and each
block holds an index from term to the sources that use it.  For each
source, a task runs through its terms and adds what each peer listed there
changes to an array with one place for each peer.  The array starts from
what the distance would be if the two shared no term.  Only those arrays
leave the task, never the pairs of entries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tallies import tally
from botwatch.session import run_dir

# What isn't part of a term: ASCII other than letters.
_BREAKS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

# Index entries in a block, and how many changes a task works out at once.
BLOCK_ENTRIES = 200_000
AT_ONCE = 4_000_000


def _add_terms(text, counts, docs) -> None:
    terms = text.encode().lower().translate(_BREAKS).split()
    counts.update(terms)
    docs.update(set(terms))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in units of a billionth, one at least; exact."""
    wide = "decimal(38,0)"
    top = (count + 5).cast("decimal(24,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", top.cast(wide), (total + 5 * terms).cast(wide)) + 1


def distances(entries: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    """Distances over the terms of one block, for each ordered pair of sources.

    ``entries`` has ``term, number, p`` (the source's number and share),
    ``peers`` has ``number, zero`` (its share of terms that it lacks).
    """
    numbers = np.sort(peers["number"].to_numpy())
    zero = peers.set_index("number")["zero"].loc[numbers].to_numpy()
    term = pd.factorize(entries["term"])[0]
    order = np.argsort(term, kind="stable")
    term, p = term[order], entries["p"].to_numpy()[order]
    place = np.searchsorted(numbers, entries["number"].to_numpy()[order])
    terms = int(term[-1]) + 1 if len(term) else 0
    begin = np.searchsorted(term, np.arange(terms + 1))
    size = np.bincount(place, minlength=len(numbers))
    own = [np.flatnonzero(place == g) for g in range(len(numbers))]

    # How far each source's terms are from the shares of peers that lack them.
    alone = np.zeros((len(numbers), len(numbers)), dtype=np.int64)
    for g, mine in enumerate(own):
        for part in np.array_split(mine, len(mine) * len(numbers) // AT_ONCE + 1):
            alone[g] += np.abs(p[part, None] - zero).sum(axis=0)

    found = []
    for g, mine in enumerate(own):
        total = (alone[g] + alone[:, g] + (terms - size[g] - size) * np.abs(zero[g] - zero)).astype(np.int64)
        lengths = begin[term[mine] + 1] - begin[term[mine]]
        for part in np.array_split(np.arange(len(mine)), int(lengths.sum()) // AT_ONCE + 1):
            length = lengths[part]
            start = begin[term[mine[part]]]
            at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
            peer, theirs, ours = place[at], p[at], np.repeat(p[mine[part]], length)
            change = (np.abs(ours - theirs) - np.abs(ours - zero[peer]) - np.abs(zero[g] - theirs)
                      + np.abs(zero[g] - zero[peer]))
            np.add.at(total, peer, change)
        found.append(pd.DataFrame({"number": numbers[g], "peer": numbers, "value": total}))
    out = pd.concat(found)
    return out[out["number"] != out["peer"]]


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of a language, and the terms that each source overuses.

    ``docs`` needs ``text, lang, source``; nulls count as empty text, other
    columns are ignored, and repeated rows count each time.  Terms are runs
    of letters; all characters past ASCII are letters, and only A-Z are
    lower-cased.  A language keeps the terms found in ``min_docs`` of its
    documents.  Output: ``lang, source, part, item, value, rank``.  Part
    ``pair`` has each other source of the language; part ``term`` has the
    ``top_terms`` terms with the largest share above the language's.  An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "source_divergence")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(tally(docs, ["lang", "source"], _add_terms), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(
        F.col("docs") >= min_docs).drop("docs")
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]), "used")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    entries = used.groupBy("lang").agg((F.floor(F.count(F.lit(1)) / BLOCK_ENTRIES) + 1).alias("blocks"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .join(langs, "lang", "left").join(entries, "lang", "left")
               .na.fill({"total": 0, "terms": 0, "lang_total": 0, "blocks": 1})
               .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source"))))
    sources = stored(sources, "sources")

    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "number", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    zero = F.when(F.col("terms") > 0, _share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms"))).otherwise(0)
    # Read again, so that Spark can tell the two sides apart.
    peers = spark.read.schema(sources.schema).parquet(f"{folder}/sources").select(
        "lang", "number", zero.cast("bigint").alias("zero"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))

    def compare(key: tuple, entries: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        return distances(entries, peers).assign(lang=key[0])

    pairs = (shares.select("lang", "block", "term", "number", "p").groupBy("lang", "block")
             .cogroup(peers.groupBy("lang", "block"))
             .applyInPandas(compare, "lang string, number int, peer int, value bigint")
             .groupBy("lang", "number", "peer").agg(F.sum("value").alias("value")))
    names = sources.select("lang", "source", "number")
    pairs = (pairs.join(names, ["lang", "number"])
             .join(names.select("lang", F.col("source").alias("item"), F.col("number").alias("peer")), ["lang", "peer"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    terms = shares.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(best))
            .unionByName(terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)))
