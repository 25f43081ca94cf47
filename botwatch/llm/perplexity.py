"""Quality rules for documents, with an n-gram language model of the corpus.

The model is a modified Kneser-Ney model over groups of five characters,
counted by Spark over the whole corpus.  It grows with the corpus and stays
distributed.  Texts are dealt into blocks of bounded size and written once, by
block.  They stay there: each block gets the log-probabilities of the groups it
holds, as a sorted array of hashes, and its texts are scored against that.

A document's perplexity is taken per letter or digit, so symbols between or
after words count against it.  Documents far outside the band usual for their
language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.llm.words import mix, runs
from botwatch.session import bucketed, run_dir, stored, work_dir

ORDER = 5

# A block is closed once its texts have this many characters, or about this many
# different groups of them.
BLOCK_CHARS = 32_000_000
BLOCK_GROUPS = 2_000_000

# Texts are counted and scored by parts of about this many characters.
PART_CHARS = 500_000
GROUPS_PER_BATCH = 50_000

# A document needs as many words, and may have at most this share of them in
# repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# How many times the distance between the quartiles of its language a
# document's log-perplexity may lie outside them.  Where texts are much
# alike, the distance counts as at least MIN_SPREAD.
BAND_WIDTH = 4
MIN_SPREAD = 0.04

SYMBOL_CHARS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _codes(text: str) -> np.ndarray:
    """The code points of ``text`` after four spaces, so that each ends a group."""
    return np.frombuffer((" " * (ORDER - 1) + text).encode("utf-32-le"), "<u4")


def _hashes(codes: np.ndarray) -> np.ndarray:
    """A hash for each group of ``ORDER`` code points in a row."""
    return runs(mix(codes.astype(np.uint64)), ORDER)


def _different(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each hash among the different ones, and where each of those comes first."""
    which, _ = pd.factorize(hashes)
    return which, np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))


class _Groups:
    """The different groups of characters in a block of texts, with their counts.

    Memory goes by the different groups and one part of the texts, not by the block.
    """

    def __init__(self):
        self.chars = self.waiting = self.rows = 0
        self.texts: list[np.ndarray] = []
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.merge_at = PART_CHARS

    def add(self, text: str) -> None:
        if text:
            self.texts.append(_codes(text))
            self.chars += len(text)
            self.waiting += len(text)
            if self.waiting >= PART_CHARS:
                self._count()

    def _count(self) -> None:
        which, first = _different(np.concatenate([_hashes(codes) for codes in self.texts]))
        # Each text has four more code points than groups.
        ends = np.cumsum([len(codes) - ORDER + 1 for codes in self.texts])
        start = first + (ORDER - 1) * np.searchsorted(ends, first, "right")
        groups = np.concatenate(self.texts)[start[:, None] + np.arange(ORDER)]
        self.parts.append((_hashes(groups.ravel())[::ORDER], groups, np.bincount(which)))
        self.texts, self.waiting, self.rows = [], 0, self.rows + len(first)
        if self.rows >= self.merge_at:
            self._merge()

    def _merge(self) -> None:
        hashes, groups, n = map(np.concatenate, zip(*self.parts))
        which, first = _different(hashes)
        self.parts = [(hashes[first], groups[first], np.bincount(which, n).astype(np.int64))]
        self.rows = len(first)
        self.merge_at = max(PART_CHARS, 2 * self.rows)

    def counts(self) -> Iterator[tuple[list[str], np.ndarray]]:
        """All groups and their counts, some at a time."""
        if self.texts:
            self._count()
        if self.parts:
            self._merge()
            _, groups, n = self.parts[0]
            for start in range(0, len(n), GROUPS_PER_BATCH):
                joined = groups[start:start + GROUPS_PER_BATCH].tobytes().decode("utf-32-le")
                yield [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)], n[start:start + GROUPS_PER_BATCH]


def deal_blocks(docs: DataFrame, key: str) -> DataFrame:
    """Rows of two kinds, both with their ``block``.

    Texts: ``key, lang, text`` and the features.  Groups of characters:
    ``gram, n``, each once a block.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([*(T.StructField(field.name, field.dataType) for field in texts.schema),
                           *(T.StructField(name, T.LongType()) for name in FEATURES),
                           T.StructField("block", T.LongType()), T.StructField("gram", T.StringType()),
                           T.StructField("n", T.LongType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, groups, key_type = TaskContext.get().partitionId() << 32, _Groups(), pa.null()

        def rows(size: int, **columns) -> pa.RecordBatch:
            types = {"key": key_type, "lang": pa.string(), "text": pa.string(), "gram": pa.string()}
            return pa.RecordBatch.from_arrays(
                [columns[name] if name in columns else pa.nulls(size, types.get(name, pa.int64()))
                 for name in schema.names], schema.names)

        def found() -> Iterator[pa.RecordBatch]:
            for grams, n in groups.counts():
                yield rows(len(n), block=pa.array(np.full(len(n), block)), gram=pa.array(grams, pa.string()), n=pa.array(n))

        for batch in batches:
            key_type = batch.column(0).type
            values = batch.column(2).to_pylist()
            for text in values:
                groups.add(text)
            features = zip(*map(text_features, values)) if values else [()] * len(FEATURES)
            yield rows(len(values), key=batch.column(0), lang=batch.column(1), text=batch.column(2),
                       block=pa.array([block] * len(values), pa.int64()),
                       **{name: pa.array(column, pa.int64()) for name, column in zip(FEATURES, features)})
            if groups.chars >= BLOCK_CHARS or groups.rows >= BLOCK_GROUPS:
                yield from found()
                block, groups = block + 1, _Groups()
        yield from found()

    return texts.mapInArrow(deal, schema)


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and 3 or more (Chen and Goodman's estimate)."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(value, 0.05), most - 0.05) for most, value in enumerate(raw, 1))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``gram, p``: the probability of each group's last character after the others.

    ``counts`` has ``gram, n``, all of ``ORDER`` characters.  A group found
    once in the whole corpus says nothing about the text that it comes from,
    so it gets the probability of the shorter group inside it.
    """
    spark = counts.sparkSession
    folder = run_dir(spark, "shorter_groups")
    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # Shorter groups count by how many different characters stand before them.
        (levels[order + 1].groupBy(F.substring("gram", 2, order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
         .write.parquet(f"{folder}/{order}"))
        levels[order] = spark.read.parquet(f"{folder}/{order}")
    tallies = None
    for order, level in levels.items():
        tally = level.agg(F.lit(order).alias("order"), *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)))
        tallies = tally if tallies is None else tallies.union(tally)
    discounts = {order: _discounts(*n) for order, *n in tallies.collect()}
    discounts[ORDER] = (1.0, *discounts[ORDER][1:])

    # Without any context, all characters are equally likely.
    lower = levels[1].agg(F.lit("").alias("shorter"), F.try_divide(F.lit(1), F.count(F.lit(1))).alias("p"))
    for order in range(1, ORDER + 1):
        one, two, more = discounts[order]
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.substring("gram", 1, order - 1).alias("context")
        contexts = levels[order].groupBy(context).agg(F.sum("n").alias("total"), F.sum(off).alias("rest"))
        lower = (levels[order].select("gram", (F.col("n") - off).alias("own"), context,
                                      F.substring("gram", 2, order - 1).alias("shorter"))
                 .join(contexts, "context").join(lower, "shorter")
                 .select(F.col("gram").alias("shorter"),
                         ((F.col("own") + F.col("rest") * F.col("p")) / F.col("total")).alias("p")))
    return lower.withColumnRenamed("shorter", "gram")


def text_features(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, words in repeated three-word windows."""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        # Within one process equal words have equal hashes; sums of three stay apart as 64-bit numbers.
        h = np.fromiter(map(hash, words), np.int64, len(words))
        windows = h[:-2] * 0x5851F42D4C957F2D + h[1:-1] * 0x14057B7EF767814F + h[2:]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.concatenate([times[which] > 1, [False, False]])
        repeated = int((twice | np.roll(twice, 1) | np.roll(twice, 2)).sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOL_CHARS)),
            len(lines) - len(set(lines)), repeated)


def _parts(texts: pa.ChunkedArray) -> Iterator[list[str]]:
    """``texts`` by parts of about ``PART_CHARS`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text.as_py())
        chars += len(part[-1])
        if chars >= PART_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _score_block(texts: pa.Table, model: pa.Table) -> pa.Table:
    """Add up the log-probabilities of each text of a block."""
    known = np.concatenate([np.zeros(0, np.uint64), *(
        _hashes(np.frombuffer("".join(grams.to_pylist()).encode("utf-32-le"), "<u4"))[::ORDER]
        for grams in model.column("gram").chunks if len(grams))])
    order = np.argsort(known)
    known, values = known[order], -np.log(model.column("p").to_numpy())[order]
    result = []
    for part in _parts(texts.column("text")):
        codes = [_codes(text) for text in part]
        hashes = [_hashes(c) for c in codes]
        joined = np.concatenate(hashes)
        which, first = _different(joined)
        logs = np.split(values[np.searchsorted(known, joined[first])][which], np.cumsum([len(h) for h in hashes])[:-1])
        for c, log in zip(codes, logs):
            letters = int(np.strings.isalnum(c.view("<U1")).sum())
            result.append(float(log.sum()) / letters if letters else None)
    return texts.drop_columns(["text", "block"]).append_column("log_perplexity", pa.array(result, pa.float64()))


def score(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, lang``, the features and ``log_perplexity`` (null without letters) of every row."""
    spark = docs.sparkSession
    with (work_dir(spark, "language_model") as folder,
          bucketed(deal_blocks(docs, key), f"{folder}/blocks", "block") as blocks):
        counts = stored(blocks.where("gram IS NOT NULL").groupBy("gram")
                        .agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), f"{folder}/counts")
        model = stored(kneser_ney(counts.select("gram", "n")), f"{folder}/model")
        needed = counts.select("gram", "blocks").join(model, "gram").select(F.explode("blocks").alias("block"), "gram", "p")
        # The texts are long; they stay where they are, and the model's rows come to them.
        texts = blocks.where("gram IS NULL").select("key", "lang", "text", *FEATURES, "block")
        schema = T.StructType([*texts.drop("text", "block").schema.fields, T.StructField("log_perplexity", T.DoubleType())])
        scored = texts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(_score_block, schema)
        return stored(scored, run_dir(spark, "quality"))


def apply_rules(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every row's features and perplexity, with ``base_failed`` and ``kept``.

    ``base_failed``: too few words, or too many in repeated windows.  Other
    rows are kept if their perplexity is in the band of their language.
    Null and empty texts have no words and fail; texts without letters or
    digits have no perplexity and are not kept; a null ``lang`` counts as a
    language of its own.  Repeated rows each get their row.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    scored = score(docs, key).withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    bands = (scored.where(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"))
             .select("lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))
    slack = BAND_WIDTH * F.greatest(F.col("high") - F.col("low"), F.lit(MIN_SPREAD))
    inside = F.col("log_perplexity").between(F.col("low") - slack, F.col("high") + slack)
    return (scored.join(bands, "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .select(F.col("key").alias(key), *FEATURES, "base_failed", "kept", F.exp("log_perplexity").alias("perplexity")))
