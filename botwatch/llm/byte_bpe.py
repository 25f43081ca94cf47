"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are split into pre-tokens
in parallel, each from its own start.  Inside an overlap the two splits
soon share a boundary, and from there on they agree; the text is cut at
that boundary and the parts are encoded on their own.  Where an overlap
holds no shared boundary (one word longer than the overlap), the chunks
from there on are joined and encoded as one part.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm import tokens

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512

# The longest pre-token that looks at fixed characters ("'re") has three.
_LOOKAHEAD = 3


def boundaries(text: str, chunk: int, overlap: int, last: bool) -> tuple[list[int], list[int]]:
    """Ends of pre-tokens in the first ``overlap`` characters and after ``chunk``.

    The second list counts from ``chunk``.  Ends that the missing text
    after the chunk could move are left out.
    """
    head, tail = [0], []
    sure = len(text) if last else len(text) - _LOOKAHEAD
    for match in regex.finditer(tokens.SPLIT_PATTERN, text):
        end = match.end()
        if end > sure:
            break
        if end <= overlap:
            head.append(end)
        if end >= chunk:
            tail.append(end - chunk)
    return head, tail


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids",
           chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add the token ids of ``text`` (little-endian unsigned 32-bit) as ``ids``.

    Every row is kept, repeated ones too.  A null text counts as empty and
    has no ids.  Strings that look like special tokens are ordinary text.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(tokens.read_file(rank_path))

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(tokens.encoder(rank_file.value).encode)

    whole = F.coalesce(F.col(text), F.lit(""))
    short = docs.where(F.length(whole) <= chunk).withColumn(ids, encoded(whole))
    long = docs.where(F.length(whole) > chunk).withColumn("__text_key", F.sha2(F.col(text), 256))
    parts = _parts(long.select("__text_key", F.col(text).alias("__text")), chunk, overlap)
    joined = (parts.withColumn("__ids", encoded("__part")).groupBy("__text_key")
              .agg(F.sort_array(F.collect_list(F.struct("__first", "__ids"))).alias("__parts"))
              .select("__text_key", F.array_join(F.transform("__parts", lambda p: F.hex(p["__ids"])), "")
                      .alias("__hex")))
    long = (long.join(joined, "__text_key", "left").withColumn(ids, F.unhex("__hex"))
            .select(*short.columns))
    return short.unionByName(long)


def _parts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """The parts of each distinct text that can be encoded on their own."""

    @F.pandas_udf("struct<head: array<int>, tail: array<int>>")
    def ends(chunks: pd.Series, last: pd.Series) -> pd.DataFrame:
        found = [boundaries(c, chunk, overlap, x) for c, x in zip(chunks, last)]
        return pd.DataFrame(found, columns=["head", "tail"])

    starts = F.sequence(F.lit(0), F.floor((F.length("__text") - 1) / chunk).cast("int"))
    chunks = (texts.select("__text_key", "__text", F.explode(starts).alias("__no"))
              .select("__text_key", "__no",
                      F.substring("__text", F.col("__no") * chunk + 1, F.lit(chunk + overlap)).alias("__chunk"),
                      (F.length("__text") <= F.col("__no") * chunk + chunk + overlap).alias("__last"))
              # Copies of a text leave here; the chunks of one text go to several tasks.
              .dropDuplicates(["__text_key", "__no"])
              .withColumn("__ends", ends("__chunk", "__last")))
    order = Window.partitionBy("__text_key").orderBy("__no")
    shared = F.array_min(F.array_intersect(F.col("__ends.head"), F.lag("__ends.tail").over(order)))
    # A split is known to be right only if all the joints before it held.
    cut = F.when(F.col("__no") == 0, 0).when(
        F.count_if((F.col("__no") > 0) & F.col("__shared").isNull()).over(order) == 0, F.col("__shared"))
    end = F.lead(F.col("__cut")).over(order)
    return (chunks.withColumn("__shared", shared).withColumn("__cut", cut)
            .withColumn("__end", F.coalesce(end, F.lit(0)) + chunk)
            .withColumn("__first", F.last(F.when(F.col("__cut").isNotNull(), F.col("__no")), True).over(order))
            .withColumn("__begin", F.coalesce("__cut", F.lit(0)))
            .select("__text_key", "__first", "__no",
                    F.substring("__chunk", F.col("__begin") + 1, F.col("__end") - F.col("__begin")).alias("__chunk"))
            .groupBy("__text_key", "__first")
            .agg(F.sort_array(F.collect_list(F.struct("__no", "__chunk"))).alias("__chunks"))
            .select("__text_key", "__first", F.array_join("__chunks.__chunk", "").alias("__part")))


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for as ``decoded``; null ids give null.

    Tokens may end inside a character, so the result is bytes, not text.
    """
    rank_file = encoded.sparkSession.sparkContext.broadcast(tokens.read_file(rank_path))

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        return ids.map(tokens.encoder(rank_file.value).decode, na_action="ignore")

    return encoded.withColumn(decoded, joined(F.col(ids)))
