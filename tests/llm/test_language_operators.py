"""Source divergence, phrases and vector links against brute force on small tables."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from botwatch.llm import divergence, phrases, vector_dup
from botwatch.streaming import sinks

DOCUMENT = "doc_id bigint, text string, lang string, source string, term string, n bigint"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def documents(spark, rows):
    """Documents from (text, lang, source), with two further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated rows and passages, nulls, blanks and other scripts."""
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "it's", "naïve", "ÉTÉ", "中文", "a1b", "x\x00y", "fog", "bank", " ", "-"]
    rows = [(None, None, None), ("", "en", "s9"), ("the the the the the the", "en", None), ("one", "zz", "only"), (". , ;", "en", "s1")]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        if rng.random() < 0.5:
            words += ["In", "the", "Fog", "bank", "of", "it's"]
        rows.append((rng.choice([" ", "  ", "\t"]).join(words).replace("- ", rng.choice([". ", "\n", "- "])),
                     rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s1", "s2", "S2", None])))
    return rows + rows[-5:]


def expected_divergence(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [lower(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def share(groups):
            total = sum(counts[g][t] for g in groups for t in kept)
            return {t: 1 + 10 ** 9 * (sum(counts[g][t] for g in groups) + 5) // (total + 5 * len(kept)) for t in kept}
        p, peers = share([(lang, source)]), [g for g in counts if g[0] == lang]
        pairs = {g[1]: sum(abs(p[t] - q[t]) for t in kept) for g in peers if g[1] != source for q in [share([g])]}
        q = share(peers)
        terms = {t: p[t] - q[t] for t in kept if own[t] and p[t] > q[t]}
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
            out |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("entries", [7, 200_000])
def test_source_divergence_equals_brute_force(spark, texts, monkeypatch, entries):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", entries)
    out = divergence.source_divergence(documents(spark, texts), min_docs=3, top_terms=4).collect()
    assert len(out) > 30
    assert {tuple(row) for row in out} == expected_divergence(texts, 3, 4)


def test_source_divergence_without_kept_terms(spark):
    rows = [("a", "en", "s1"), ("b", "en", "s2")]
    assert {tuple(r) for r in divergence.source_divergence(documents(spark, rows)).collect()} == {
        ("en", "s1", "pair", "s2", 0, 1), ("en", "s2", "pair", "s1", 0, 1)}
    assert divergence.source_divergence(documents(spark, [])).collect() == []


def expected_phrases(rows, least, places):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if a >= least and len(p) > 1}
        held = {p[i:j] for p in candidates for i, j in itertools.combinations(range(len(p) + 1), 2)
                if j - i < len(p) and f[p[i:j]] == f[p]}
        scored = []
        for p in candidates - held:
            score, _, left, right = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:places], 1)}
    return out


@pytest.mark.parametrize("least, places", [(3, 2000), (4, 10), (9, 3)])
def test_phrases_equal_brute_force(spark, texts, least, places):
    out = {tuple(row) for row in phrases.collocations(documents(spark, texts), least, places).collect()}
    assert len(out) >= 6
    assert out == expected_phrases(texts, least, places)


def test_rare_phrases_of_frequent_words_are_not_counted_as_text(spark, monkeypatch):
    """Forty frequent words in ever new order, and one phrase that comes back."""
    rng = random.Random(2)
    rows = [(" ".join([*rng.sample([f"w{i}" for i in range(40)], 40), ".", "over and over again"]), "en", None) for _ in range(60)]
    counted, count = [], phrases.tally

    def tally(*given):
        counted.append(count(*given))
        return counted[-1]

    monkeypatch.setattr(phrases, "tally", tally)
    found = phrases.collocations(documents(spark, rows), 30).collect()
    assert [row.phrase for row in found] == ["over and over again"]
    several = {row.term for terms in counted for row in terms.where("term LIKE '% %'").collect()}
    assert several == {"over and", "and over", "over again", "over and over", "and over again", "over and over again"}


def test_no_phrases(spark):
    assert phrases.collocations(documents(spark, [])).collect() == []
    assert phrases.collocations(documents(spark, [("a b", "en", None), (None, None, None)])).collect() == []


def expected_links(rows, cosine):
    good = {i: np.array(v, float) for i, (_, v) in enumerate(rows)
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    size = max(map(len, good.values()))
    units = {i: np.pad(v, (0, size - len(v))) / np.linalg.norm(v) for i, v in good.items()}
    near = {i: {j for j in units if j != i and units[i] @ units[j] >= cosine} for i in units}
    out = []
    for i, (vec_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            fresh = near.get(todo.pop(), set()) - seen
            seen |= fresh
            todo += fresh
        smallest = min(rows[j][0] for j in seen)
        out.append((vec_id, len(near.get(i, ())), smallest, smallest == vec_id))
    return sorted(out)


@pytest.mark.parametrize("part", [9, 25_000])
def test_vector_links_equal_brute_force(spark, monkeypatch, part):
    """Chains, exact and scaled copies, and vectors that can't be compared; small parts make many tasks."""
    monkeypatch.setattr(vector_dup, "PART_VECTORS", part)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 10))
    found = [b + step * 0.12 * rng.standard_normal(10) for b in base for step in range(6)]
    found += [found[3], found[3], 2 * found[3], found[8] * 1024, -found[8]]
    vectors = [v.astype(np.float32).tolist() for v in found]
    vectors += [None, [], [0.0] * 10, [float("nan")] * 10, [float("inf")] + [1.0] * 9, [None] + [1.0] * 9, vectors[0][:9], [1.0]]
    rows = [(1000 - 7 * i, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id bigint, embedding array<float>, node int, slab int")
    assert sorted(map(tuple, vector_dup.link_vectors(table, 0.9).collect())) == expected_links(rows, 0.9)


@pytest.mark.parametrize("same", [True, False])
def test_vectors_that_are_not_linked_are_compared_in_one_subspace(monkeypatch, same):
    """Only links need to know in which subspace they are closest."""
    vectors = np.random.default_rng(1).standard_normal((600, 32))
    vectors[300:320] = 2 * vectors[:20]
    rows = pd.DataFrame({"node": range(600), "side": [0] * 300 + [1] * 300, "copies": 1, "embedding": list(vectors)})
    compared, squares = [], vector_dup._squares

    def counted(a, b):
        compared.append(len(a) * len(b))
        return squares(a, b)

    monkeypatch.setattr(vector_dup, "_squares", counted)
    found = pd.concat([vector_dup.join_parts(rows, space, same, 0.9, 32) for space in range(4)])
    assert sorted(zip(found["node"], found["links"], found["root"])) == sorted(
        (i, 1, i % 300) for i in [*range(20), *range(300, 320)])
    assert sum(compared) <= 4 * 4 * 20 * 20


def test_vectors_are_joined_by_hash_first(spark):
    """Zeros of either sign are equal, so these vectors are copies."""
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, 0.0]), (4, None)]
    with sinks.query_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = vector_dup.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
        assert "SortMergeJoin [hash#" in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


def test_tables_without_usable_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert vector_dup.link_vectors(spark.createDataFrame([], schema)).collect() == []
    assert [tuple(r) for r in vector_dup.link_vectors(spark.createDataFrame([(4, None)], schema)).collect()] == [(4, 0, 4, True)]
