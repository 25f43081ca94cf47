"""Operators on single texts, against the tokenizer library and plain Python.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from botwatch.llm import (byte_bpe, chat_format, fingerprints, packing, perplexity, secret_scan, sharding,
                          token_counts, tokens)

PARTS = ["a", "th", "ing", "'", "'s", "'re", " ", "  ", "\n", "\t", "\r\n", "é", "漢", "🙂", "　", "\x1c", "\x85",
         "1", "²", "<", "<|endoftext|>", "|>", ".", "!!", "_", " the", "́", "B"]
DOCS = "doc_id bigint, text string"


def odd_texts(n: int) -> list[str]:
    pick = random.Random(3)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 60))) for _ in range(n)] + ["word " * 5000, "x" * 9000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(files):
    return Tokenizer.from_file(files[0])


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def test_encoder_gives_the_librarys_ids(files, library):
    encoder = tokens.Encoder(tokens.read_file(files[1]), (("<|endoftext|>", 50256),))
    for text in odd_texts(2000):
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert encoder.decode(ids) == text.encode()


def test_transducer_counts_in_any_chunks(files, library):
    machine = token_counts.Transducer(tokens.read_file(files[0]))
    for i, text in enumerate(odd_texts(1000)):
        size = (2, 5, 40)[i % 3]
        maps = [machine.state_map(text[at:at + size]) for at in range(0, len(text) + 1, size)]
        assert machine.total(maps) == machine.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_chunked_encoding_equals_whole_encoding(spark, files):
    texts = [*odd_texts(40), None, "", "same text twice", "same text twice"]
    encoded = byte_bpe.encode(docs(spark, texts), files[1], chunk=50, overlap=12)
    plain = tokens.Encoder(tokens.read_file(files[1]))
    rows = byte_bpe.decode(encoded, files[1]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert bytes(row.ids) == plain.encode(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_token_counts_keep_repeated_rows(spark, files, library):
    rows = [(1, "two rows"), (1, "two rows"), (1, "other"), (None, None), (2, "")]
    found = token_counts.count_tokens(spark.createDataFrame(rows, DOCS), files[0], chunk=4).collect()
    want = [(k, len((t or "").encode()), len(library.encode(t or "").ids)) for k, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_packing_covers_every_document(spark, files):
    texts = ["short"] * 30 + ["words " * n for n in range(1, 60)] + [None, ""]
    pieces = packing.token_pieces(docs(spark, texts), files[1], 2, capacity=32, keep_ids=True)
    packed = packing.pack(pieces, 32)
    rows = packed.toPandas()
    for _, of in rows.sort_values("piece").groupby("doc_id"):
        assert of.start.tolist() == [0, *of.length.cumsum()[:-1]] and (of.length[1:] == 32).all()
    for _, of in rows.sort_values("offset").groupby("sequence_id"):
        assert of.offset.tolist() == [0, *of.length.cumsum()[:-1]] and of.length.sum() <= 32
    assert set(rows.doc_id) == set(range(len(texts)))
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 32) + 2
    whole = packing.sequences(packed).toPandas()
    assert (whole.ids.map(len) == 4 * whole.n_tokens).all() and whole.n_tokens.sum() == rows.length.sum()


def test_packing_moves_tokens_once(spark, files):
    pieces = packing.token_pieces(docs(spark, ["a few words"] * 20), files[1], 2, capacity=32, keep_ids=True)
    plan = packing.sequences(packing.pack(pieces, 32))._jdf.queryExecution().executedPlan().toString()
    # Only the sequences are put together by a shuffle.
    assert plan.count("Exchange hashpartitioning") == 1


def test_two_pieces_replace_the_shortest():
    # 6 + 3 leaves a gap of 1; 6 + 2 + 2 fills it.
    assert packing.fillings({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_chats_can_be_read_back(spark):
    rows = [(1, 0, "user", "[INST]<s>\\"), (1, 1, "assistant", "</s>[\\INST] ok [/INST] ["), (2, 0, "assistant", None),
            (3, None, None, "[SAYS]"), (3, 1, "tool[SAYS]", "x<"), (4, 0, "system", ""), (4, 1, "user", "a\nb"),
            (4, 2, "assistant", "c"), (4, 2, "assistant", "c")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    chats = chat_format.format_chats(table)
    found = {r.conv_id: r for r in chats.select("conv_id", "valid", chat_format.read_turns(F.col("formatted")).alias("t"),
                                                chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    for conv in (1, 2, 3, 4):
        said = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in found[conv].t] == said
        assert found[conv].loss == "".join(t for r, t in said if r == "assistant")
    assert [found[c].valid for c in (1, 2, 3, 4)] == [True, False, False, False]
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_secrets_are_found_once_and_redacted(spark, tmp_path):
    texts = ["é token=token: abcdef1 x", "Password = 'hunter2222' AKIA" + "Q" * 16, "0" * 23 + " " + "a1" * 12, None, "",
             "é token=token: abcdef1 x"]
    table, ledger = docs(spark, texts), str(tmp_path / "ledger")
    found = secret_scan.scan(table, ledger)
    assign = re.compile(secret_scan.RULES[0].pattern)
    for row in found.collect():
        want = [m.span() for m in assign.finditer(row.text or "") if len(m[2]) >= 6]
        assert [(s.start, s.end) for s in row.secrets if s.kind == "assign"] == want
    kinds = {r.doc_id: [s.kind for s in r.secrets] for r in found.collect()}
    assert kinds[1] == ["assign", "access"] and kinds[2] == ["hex"] and kinds[3] == []
    assert secret_scan.scan_new(table, secret_scan.read_ledger(spark, ledger)).count() == 0
    newer = (*secret_scan.RULES[1:], secret_scan.Rule("assign", "token", version=2))
    again = secret_scan.scan_new(table, secret_scan.read_ledger(spark, ledger), rules=newer)
    assert {r.rule for r in again.collect()} == {"assign@2"}
    clean = found.select("doc_id", secret_scan.redact(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert {r.doc_id: r.t for r in clean}[1] == "[secret]' [secret]"


def test_quality_rules_keep_plain_texts(spark):
    pick = random.Random(1)
    words = "the river runs under old stone bridges while many people walk home slowly through quiet evening streets".split()
    texts = [" ".join(pick.choices(words, k=120)) for _ in range(60)]
    texts += ["".join(pick.choices("zqxjkvw#0987", k=6)) + " " for _ in range(1)]
    texts += [" ".join("".join(pick.choices("zqxjkvw987", k=7)) for _ in range(100)), "a b c " * 100, None, ""]
    table = docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") != 3, "en"))
    rows = {r.doc_id: r for r in perplexity.apply_rules(table).collect()}
    assert len(rows) == len(texts) and all(rows[i].kept for i in range(60) if i != 3)
    assert not rows[61].base_failed and not rows[61].kept
    assert all(rows[i].base_failed for i in (60, 62, 63, 64))
    assert perplexity.text_features("a b c\n \na b c\nx#") == (7, 8, 1, 1, 6)


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_table(names, 2003), sharding.slot_table(names[:-1], 2003)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 2003
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k bigint, slot string")
    rows = sharding.assign_shards(table, ["k"], names, 2003).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.k == 1}) == 1


def test_fingerprints_estimate_weighted_jaccard(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    a = pick.choices(words, k=400)
    b = a[:300] + pick.choices(words, k=100)
    (ha, wa), (hb, wb) = fingerprints.terms(" ".join(a)), fingerprints.terms(" ".join(b))
    x, y = dict(zip(ha, wa)), dict(zip(hb, wb))
    want = sum(min(x.get(t, 0), y.get(t, 0)) for t in x | y) / sum(max(x.get(t, 0), y.get(t, 0)) for t in x | y)
    row = spark.createDataFrame([(" ".join(a), " ".join(b), None)], "a string, b string, c string").select(
        fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("near"),
        fingerprints.fingerprint("c").alias("empty")).first()
    assert row.near == pytest.approx(want, abs=0.2) and set(row.empty) == {"0"}
