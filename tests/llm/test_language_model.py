"""The language model of the quality rules."""

from __future__ import annotations

import itertools
import math
import os
import pathlib
import tracemalloc
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from botwatch.llm import perplexity
from botwatch.session import bucketed, run_dir, shared_dir

SCHEMA = "doc_id bigint, text string, lang string, gram string"
TEXTS = ["the cat sat on the mat, the cat sat on the hat", "the hat sat on the cat", "a", "", None, "### | ###",
         "Η γάτα κάθεται στο χαλί. Η γάτα κάθεται.", "猫坐在垫子上。猫坐在帽子上。猫坐在垫子上。", "😀 the cat 😀 the cat",
         "the hat sat on the cat", "x" * 50_000]


def brute_force(texts: list[str | None]) -> list[float | None]:
    """Log-perplexity per letter, from one dictionary for each length of group."""
    size = perplexity.ORDER
    found = [[(" " * (size - 1) + t)[i:i + size] for i in range(len(t))] for t in (t or "" for t in texts)]
    levels = {size: Counter(itertools.chain(*found))}
    for order in range(size - 1, 0, -1):
        levels[order] = Counter(gram[1:] for gram in levels[order + 1])
    p = {"": 1 / len(levels[1])}
    for order in range(1, size + 1):
        of = Counter(levels[order].values())
        off = list(perplexity._discounts(*(of[i] for i in range(1, 5))))
        if order == size:
            off[0] = 1.0
        after = defaultdict(list)
        for gram, n in levels[order].items():
            after[gram[:-1]].append(n)
        for gram, n in levels[order].items():
            counts = after[gram[:-1]]
            rest = sum(off[min(m, 3) - 1] for m in counts)
            p[gram] = (n - off[min(n, 3) - 1] + rest * p[gram[1:]]) / sum(counts)
    letters = [sum(map(str.isalnum, t or "")) for t in texts]
    return [-sum(math.log(p[g]) for g in grams) / n if n else None for grams, n in zip(found, letters)]


@pytest.mark.parametrize("block_chars", [perplexity.BLOCK_CHARS, 1])
def test_scores_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(perplexity, "BLOCK_CHARS", block_chars)
    table = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    rows = {r.key: r.log_perplexity for r in perplexity.score(table).collect()}
    for i, want in enumerate(brute_force(TEXTS)):
        assert rows[i] == (want if want is None else pytest.approx(want, rel=1e-9)), i


def test_probabilities_after_each_context_sum_to_one(spark):
    grams = ["".join(g) for g in itertools.product("ab", repeat=perplexity.ORDER)]
    counts = spark.createDataFrame([(g, 1 + i * i % 7) for i, g in enumerate(grams)], "gram string, n bigint")
    sums = (perplexity.kneser_ney(counts).groupBy(F.substring("gram", 1, perplexity.ORDER - 1))
            .agg(F.sum("p").alias("p")).collect())
    assert len(sums) == len(grams) // 2 and all(r.p == pytest.approx(1) for r in sums)


def test_null_and_repeated_ids_keep_their_rows_and_empty_tables_work(spark):
    rows = [(None, "the cat sat", "en", ""), (None, "the hat", None, ""), (1, "the cat sat", "en", ""),
            (1, "the cat sat", "en", "")]
    found = perplexity.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 2), (0, 3), (1, 3), (1, 3)]
    assert perplexity.apply_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_verdicts_agree_with_labels(spark):
    """The labels are never read by the rules, so all of them are held out."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    verdicts = perplexity.apply_rules(spark.read.parquet(f"{folder}/documents.parquet")).where("NOT base_failed")
    kept = {r.quality: r.kept for r in verdicts.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.99


def test_scores_leave_no_copies_of_the_texts(spark):
    tables = pathlib.Path(shared_dir(spark).removeprefix("file:")) / "runs"
    before = set(tables.glob("*/blocks"))
    rows = [(i, f"some words of text {i}", "en") for i in range(5)]
    assert perplexity.score(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).count() == 5
    assert set(tables.glob("*/blocks")) == before


def test_counting_groups_takes_memory_for_a_part_of_the_texts():
    groups = perplexity._Groups()
    tracemalloc.start()
    for i in range(400):
        groups.add(f"text {i} " + "some words over and over " * 400)
    counted = sum(int(n.sum()) for _, n in groups.counts())
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counted == groups.chars > 4_000_000
    assert peak < 15 * groups.chars


def test_blocks_of_many_different_groups_are_closed_early(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "BLOCK_GROUPS", 5)
    rows = [(i, f"word{i} " * (perplexity.PART_CHARS // 6 + 1), "en") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        blocks = perplexity.deal_blocks(docs, "doc_id").where("gram IS NULL").select("block").distinct().count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert blocks == 4


def test_bucketed_rows_are_grouped_where_they_are(spark):
    rows = spark.range(100).selectExpr("id % 7 AS block", "id")
    with bucketed(rows, f"{run_dir(spark, 'bucketed')}/rows", "block") as table:
        counts = table.groupBy("block").count()
        assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
        assert {r["count"] for r in counts.collect()} == {14, 15}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]
