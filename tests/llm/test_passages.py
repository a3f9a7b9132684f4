"""Repeated passages against direct counting of every window."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace

import numpy as np
import pytest

from quill.llm import passages
from quill.llm.repeats import without_repeats
from quill.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id bigint, text string, lang string"


def made_up_documents(seed: int, n: int = 60) -> list[tuple]:
    """Made-up texts that share passages, with copies, periods, empty and missing ones."""
    rng = random.Random(seed)
    words = ["aé", "b", "cc", "d", "e\t", "f\n", "gg", "h"]
    shared = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(4)]
    rows = [(0, None, "x"), (1, "", "x"), (2, "a " * 70, None), (3, "z" * 300, "y"), (4, "a " * 60, "y")]
    for i in range(5, n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            parts.insert(rng.randint(0, 3), rng.choice(shared))
        rows.append((i, " ".join(parts), "x"))
    rows += [(n + i, rows[7][1], "copy") for i in range(5)]
    rng.shuffle(rows)
    return rows


def brute_force(rows, size: int, by_words: bool):
    first, out = {}, {}
    for doc, text, _ in sorted(rows):
        body = (text or "").encode()
        units = body.split() if by_words else body
        gone = np.zeros(len(units), bool)
        for i in range(len(units) - size + 1):
            window = tuple(units[i : i + size])
            if window not in first:
                first[window] = doc
            elif not by_words or first[window] < doc:
                gone[i : i + size] = True
        kept = [u for u, g in zip(units, gone) if not g]
        kept = b" ".join(kept) if by_words else bytes(kept)
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        out[doc] = (len(units), int(gone.sum()), spans, kept)
    return out


@pytest.mark.parametrize("by_words, size", [(True, 13), (False, 100), (False, 20), (True, 3)])
@pytest.mark.parametrize("hot, block_bytes", [(20_000, 8 << 20), (3, 600), (10, 2000)])
def test_removes_what_direct_counting_removes(spark, by_words, size, hot, block_bytes):
    rows = made_up_documents(size)
    docs = spark.createDataFrame(rows, SCHEMA)
    remove = passages.remove_repeated_words if by_words else passages.remove_repeated_bytes
    got = remove(docs, size, hot=hot, block_bytes=block_bytes).collect()
    want = brute_force(rows, size, by_words)
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_units, row.n_removed, row.n_spans, bytes(row.text or b"")) == want[row.doc_id]
    assert {r.lang for r in got} == {r[2] for r in rows}


def test_whole_table_by_words_and_bytes(spark, sf001):
    rows = [(r.doc_id, r.text, None) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = brute_force(rows, 13, True)
    for row in passages.repeated_word_passages(spark, sf001).collect():
        n, removed, spans, kept = want[row.doc_id]
        assert (row.n_words, row.n_removed, row.n_spans) == (n, removed, spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_clashing_names_missing_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1, "a"), (None, text, 2, "b"), (5, text, 3, "c"), (5, text, 3, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block int, n_removed string")
    got = {(r.doc_id, r.block): r.n_removed for r in passages.remove_repeated_words(docs).collect()}
    assert got == {(None, 1): 30, (None, 2): 30, (5, 3): 0}
    for remove in (passages.remove_repeated_words, passages.remove_repeated_bytes):
        assert remove(docs.limit(0)).count() == 0


def test_long_repetitive_texts(spark):
    # Made-up texts of one word, a few words or one character over and over.
    words = [("a " * 3_000_000, 0), ("a " * 3_000_001 + "end", 3_000_001), ("b c d " * 400_000, 0), ("c d b " * 400_000, 1_200_000)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(words)], "doc_id int, text string")
    got = {r.doc_id: r.n_removed for r in passages.remove_repeated_words(docs).select("doc_id", "n_removed").collect()}
    assert got == {i: removed for i, (_, removed) in enumerate(words)}
    signs = [("z" * 5_000_000, 4_999_999), ("z" * 5_000_000 + "y", 5_000_000), ("-=" * 1_000_000, 1_999_998)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(signs)], "doc_id int, text string")
    got = {r.doc_id: r.n_removed for r in passages.remove_repeated_bytes(docs).select("doc_id", "n_removed").collect()}
    assert got == {i: removed for i, (_, removed) in enumerate(signs)}


def test_pieces_of_long_runs(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(["ab ", "c "]) * rng.randint(1, 90) for _ in range(6)), "x") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for by_words, rule in ((True, passages.word_windows(12)), (False, passages.byte_windows(12))):
        want = brute_force(rows, 12, by_words)
        for row in without_repeats(docs, replace(rule, piece=7), block_bytes=900).collect():
            assert (row.n_units, row.n_removed, row.n_spans, bytes(row.text or b"")) == want[row.doc_id]


def test_cut_text_stays_valid(spark):
    shared = "".join(chr(0xE0 + i) for i in range(80))  # 160 bytes
    rows = [(1, f"first {shared} a", "x"), (2, f"b {shared} second\ufffd", "y"), (3, None, "z"), (4, "own\ufffd", "z")]
    got = passages.cut_repeated_text(spark.createDataFrame(rows, "doc_id int, text string, n_spans string"))
    assert got.columns == ["doc_id", "text", "n_spans"]
    assert sorted(got.collect(), key=lambda r: r.doc_id) == [rows[0], (2, "bsecond", "y"), *rows[2:]]


def test_suffix_array_orders_suffixes():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(rng.randrange(rng.choice([1, 2, 20])) + 97 for _ in range(rng.randint(1, 200)))
        text = (text[:9] * 40)[: len(text)] if rng.random() < 0.3 else text
        array = np.frombuffer(text, np.uint8)
        order = suffix_array(array)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(array, order)
        for a, b in zip(order[1:].tolist(), order.tolist()):
            n = int(shared[a])
            assert text[a : a + n] == text[b : b + n]
            assert text[a + n : a + n + 1] != text[b + n : b + n + 1] or max(a, b) + n == len(text)
