"""The corpus jobs: each applies one operator to a whole table.

Every job takes the session and the folder that holds the tables.  The
tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import (byte_bpe, divergence, line_dedup, near_dup, packing, perplexity, phrases, secret_scan, sharding,
                          token_counts, vector_dup)
from botwatch.session import run_dir

# The end-of-text token of the byte-level vocabulary, and the token that
# closes each document in a packed sequence.
END_OF_TEXT = (("<|endoftext|>", 50256),)
DOCUMENT_END = 2

MAX_TOKENS = 512
SHARDS = [f"shard-{i:03d}" for i in range(64)]

# Texts can be long, so few of them go to Python at a time.
TEXTS_PER_BATCH = "500"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after limiting how many rows the session sends to Python at once."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return docs


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return in_batches(spark.read.parquet(f"{folder}/documents.parquet"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode it again, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(documents(spark, folder).select("doc_id", "text"), ranks)
    return (byte_bpe.decode(encoded.select("doc_id", "ids"), ranks)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def line_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents, with the lines it repeats or nearly repeats."""
    return line_dedup.match_lines(documents(spark, folder).select("doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every text holds secrets, from a ledger that starts empty."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = secret_scan.scan(docs, run_dir(spark, "secret_ledger")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rank"] < 3)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule features, perplexity and verdict of every document."""
    return perplexity.apply_rules(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(documents(spark, folder).select("doc_id"), ["doc_id"], SHARDS)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_dup.near_duplicates(documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document lie in the packed sequences."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"),
                                  DOCUMENT_END, special=END_OF_TEXT)
    return packing.pack(pieces)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and in which words."""
    return divergence.source_divergence(documents(spark, folder))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language."""
    return phrases.collocations(documents(spark, folder))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return vector_dup.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
