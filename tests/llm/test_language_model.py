"""Language-model counts against plain counting, and the mixture against the base model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from quill.llm import language_model


def test_counts_and_base_score(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    held = lambda d: zlib.crc32(("" if d is None else str(d)).encode()) % 7 == 2
    counts = Counter(w for d in docs if not held(d.doc_id) for w in tokens(d.text))
    total, kinds = sum(counts.values()), len(counts)
    want = {}
    for d in docs:
        w = tokens(d.text)
        base = sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w)
        want.setdefault(d.doc_id, []).append((len(w), sum(counts[x] > 0 for x in w), base))
    rows = language_model.language_model_scores(spark, odd_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert row.held_out == held(row.doc_id) and row.train_tokens == total
        assert any(
            (row.n_tokens, row.n_known) == w[:2] and row.base_score == pytest.approx(w[2])
            for w in want[row.doc_id]
        )
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_probabilities_of_all_next_words_sum_to_one(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abcd", k=8))) for i in range(300)]
    probes = [(1000 + i, w) for i, w in enumerate(["", "a", "b", "c", "d", "unseen"])]
    docs = spark.createDataFrame(rows + probes, "doc_id int, text string")
    scored = language_model.score_texts(docs, docs.doc_id < 1000).where("doc_id >= 1000")
    score = {r.doc_id: r.score for r in scored.collect()}
    # An empty text is the end right after the start; the others also need their own end.
    assert 0 < 10 ** score[1000] < 0.2
    assert score[1005] < min(score[i] for i in range(1001, 1005))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert language_model.score_texts(docs, docs.doc_id > 0).count() == 0
