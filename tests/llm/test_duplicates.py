"""Similarity joins and the pipeline, against brute force over made-up documents."""

from __future__ import annotations

import itertools
import pathlib
import random
import time

import pytest

import corpus_pipeline
from botwatch.llm import line_dedup, near_dup
from botwatch.llm.components import connected_components
from botwatch.session import shared_dir

DOCS = "doc_id bigint, text string"


def runs(text: str) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def alike(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 4 * len(a & b) >= 3 * len(a | b)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(4)
    made = [None, "", " \n ", "one", "One", "two words"]
    for _ in range(12):
        base = [f"w{pick.randrange(500)}" for _ in range(60)]
        for _ in range(8):
            copy = base.copy()
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(60)] = f"w{pick.randrange(500)}"
            made.append(" ".join(copy[:30]) + "\n" + " ".join(copy[30:]))
    return made


def smallest_linked(sets: list[frozenset]) -> list[int]:
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if alike(sets[a], sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("leaf_sets", [512, 4])
def test_near_duplicates(spark, texts, leaf_sets):
    rows = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS), trees=16,
                                    leaf_sets=leaf_sets).collect()
    sets = [runs(t or "") for t in texts]
    want = smallest_linked(sets)
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) and all(found[i].n_shingles == len(s) for i, s in enumerate(sets))
    wrong = sum(found[i].component_id != w for i, w in enumerate(want))
    # Small leaves test the blocks of nodes that stay large, where a few links may be missed.
    assert wrong == 0 if leaf_sets > len(texts) else wrong <= 0.1 * len(texts)


def test_copies_of_one_text_that_differ_from_each_other(spark):
    # Each copy is linked with the last document only, which joins them all.
    pick = random.Random(6)
    base = [f"w{i}" for i in range(204)]
    copies = []
    for _ in range(60):
        copy = base.copy()
        for place in pick.sample(range(5, 199, 6), 4):
            copy[place] = f"x{pick.randrange(10 ** 9)}"
        copies.append(" ".join(copy))
    docs = [*copies, " ".join(base)]
    sets = [runs(t) for t in docs]
    assert all(alike(s, sets[-1]) for s in sets) and sum(alike(a, b) for a, b in itertools.combinations(sets[:-1], 2)) < 200
    rows = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(docs)), DOCS), leaf_sets=8).collect()
    assert {r.component_id for r in rows} == {0} and sum(r.kept for r in rows) == 1


def test_line_matches(spark, texts):
    rows = line_dedup.match_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    lines = {(d, i): line for d, t in enumerate(texts) for i, line in enumerate((t or "").split("\n")) if line.strip()}
    first: dict[str, tuple] = {}
    for place in sorted(lines):
        first.setdefault(lines[place], place)
    sets = {place: runs(line) for line, place in first.items()}
    links = {a: [b for b in sets if b != a and alike(sets[a], sets[b])] for a in sets}
    assert len(rows) == len(lines)
    for r in rows:
        place, own = (r.doc_id, r.line_no), first[lines[r.doc_id, r.line_no]]
        assert (r.class_doc_id, r.class_line_no, r.n_links) == (*own, len(links[own]))
        assert r.kept == (place == own and not any(b < own for b in links[own]))


def test_copies_with_a_change_in_one_place_are_compared_as_one(spark, tmp_path):
    base = [f"w{i}" for i in range(60)]
    # Each copy has another word of its own in one of three places.
    copies = [" ".join([*base[:at], f"x{i}", *base[at + 1:]]) for i, at in enumerate([0, 1, 59] * 20)]
    docs = spark.createDataFrame(list(enumerate([" ".join(base), *copies])), DOCS)
    members, kinds = line_dedup._kinds(line_dedup._lines(docs), str(tmp_path))
    assert members.count() == 61 and line_dedup._pairs(kinds).count() == 6
    rows = line_dedup.match_lines(docs).collect()
    assert {r.n_links for r in rows} == {60} and [r.doc_id for r in rows if r.kept] == [0]


def test_line_matches_free_the_disk(spark, texts):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    tables = pathlib.Path(shared_dir(spark).removeprefix("file:")) / "runs"
    before, size = set(tables.glob("*/*")), files.getAllFiles().size()
    line_dedup.match_lines(spark.createDataFrame(list(enumerate(texts)), DOCS))
    # Only what the result reads is left.
    assert {path.name for path in set(tables.glob("*/*")) - before} == {"links"}
    end = time.monotonic() + 20
    while files.getAllFiles().size() > size and time.monotonic() < end:
        time.sleep(0.2)
    assert files.getAllFiles().size() <= size


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, texts, empty):
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, __id string")
    docs = docs.drop("__id").limit(0) if empty else docs.drop("__id")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns, docs = docs.columns, stage(spark, docs, "")
        rows = docs.count()
        assert (rows == 0) == empty
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns


def test_pipeline_keeps_documents_without_an_id_of_their_own(spark):
    pick = random.Random(8)
    lines = [[" ".join(f"w{pick.randrange(500)}" for _ in range(40)) for _ in range(3)] for _ in range(6)]
    # The second document repeats a line of the first.
    lines[1][2] = lines[0][2]
    ids = [None, None, None, 5, 5, 7]
    rows = [(i, "\n".join(text), "en", "s", 1) for i, text in zip(ids, lines)]
    # The same text again, once as an equal row and once under another id.
    rows += [rows[3], (9, *rows[4][1:])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    # One of the two documents that share a line keeps it.
    found = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    want = [[(i or 0, "\n".join(text[:2] if n == short else text)) for n, (i, text) in enumerate(zip(ids, lines))]
            for short in (0, 1)]
    assert found in [sorted(w) for w in want]
