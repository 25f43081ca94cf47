"""A training corpus from raw documents, in five stages.

Each stage is a function of the session, the documents that the stage
before it kept, and the folder of the tables.  Its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import jobs, line_dedup, near_dup, packing, perplexity, secret_scan
from botwatch.session import run_dir


KEY = "__key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row; only rows that are equal throughout share one.

    It is the doc_id, or where rows share a doc_id or have none, the doc_id
    with hashes of the whole row.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    # Hashes pass over nulls, so where they are counts too.
    values = [value for c in docs.columns for value in (F.col(c).isNull(), F.col(c))]
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64(*values).alias("h"),
                                         F.xxhash64(F.lit(1), *values).alias("g")))


def _only(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is in ``kept``."""
    keys = kept.select(F.col(KEY).alias("__kept"))
    return keyed.join(keys, F.col(KEY).eqNullSafe(F.col("__kept")), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    keyed = _keyed(jobs.in_batches(docs))
    return _only(keyed, perplexity.apply_rules(keyed, key=KEY).where("kept")).drop(KEY)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats or nearly repeats."""
    keyed = _keyed(docs).withColumnsRenamed({"doc_id": "__doc_id", KEY: "doc_id"})
    kept = line_dedup.drop_repeated_lines(keyed).drop("doc_id").withColumnRenamed("__doc_id", "doc_id")
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    keyed = _keyed(jobs.in_batches(docs))
    number = F.xxhash64(KEY)
    groups = near_dup.near_duplicates(keyed.select(number.alias("doc_id"), "text"))
    # In a struct, a null key counts as the smallest.
    first = (keyed.select(KEY, number.alias("doc_id")).join(groups.select("doc_id", "component_id"), "doc_id")
             .groupBy("component_id").agg(F.min(F.struct(KEY)).alias("first")).select(f"first.{KEY}"))
    return _only(keyed, first).dropDuplicates([KEY]).drop(KEY)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    found = secret_scan.scan(docs, run_dir(spark, "secret_ledger"))
    redacted = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets"))).drop("secrets")
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the documents into training sequences."""
    pieces = packing.token_pieces(jobs.in_batches(docs), jobs.tokenizer_file("byte_bpe_50k.tiktoken"),
                                  jobs.DOCUMENT_END, special=jobs.END_OF_TEXT, keep_ids=True)
    return packing.sequences(packing.pack(pieces))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("secret scans", secrets),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
