"""Packing keeps every token once and fills sequences without gaps."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quill.llm import packing
from quill.llm.wordpieces import texts_by_size

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


def test_plan_places_each_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.randint(1, 60)
        counts = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(rng.randint(0, 20))}
        plan = packing.best_fit(counts, capacity)
        ranks, used = defaultdict(list), defaultdict(set)
        for row, (length, rank, each, sequence, offset) in enumerate(plan.tolist()):
            later = [r for r in plan[row + 1 :].tolist() if r[0] == length]
            last = later[0][1] if later else counts[length]
            for r in range(rank, last):
                ranks[length].append(r)
                at = offset + (r - rank) % each * length
                tokens = set(range(at, at + length))
                assert not tokens & used[sequence + (r - rank) // each]
                used[sequence + (r - rank) // each] |= tokens
        assert {n: len(r) for n, r in ranks.items()} == counts
        assert all(tokens == set(range(max(tokens) + 1)) for tokens in used.values())
        assert all(max(tokens) < capacity for tokens in used.values())


@needs_tokenizer
def test_texts_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    from quill.llm.wordpieces import TextEncoder

    texts = ["It's ONE two x y\x1cz", "é ́a ΣΑΣ  ΟΔΟΣ.", "a<|endoftext|>b", "", " 12 ''s don't", "ﬁ İ 漢字", None]
    texts += ["  A1b2!!é??\t", "K Å ÷×", "ß ẞ ÿ ÞORN", "a\x0bb", "a" * 5000, "x\x85y\xa0z", "$$$.%5", "\n"]
    plain = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, TextEncoder(TOKENIZER).ids(pa.array(texts)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_batches_are_sliced_by_size():
    batch = pa.record_batch([pa.array([1, 2, 3, 4]), pa.array(["abc", "", "defgh", "i"])], names=["doc_id", "text"])
    assert [(ids, texts.to_pylist()) for ids, texts in texts_by_size([batch], 3)] == [
        ([1, 2], ["abc", ""]),
        ([3], ["defgh"]),
        ([4], ["i"]),
    ]


@needs_tokenizer
@pytest.mark.parametrize("ranked_at_once", [500_000, 3])
def test_round_trip(spark, sf001, monkeypatch, ranked_at_once):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "RANKED_AT_ONCE", ranked_at_once)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    docs = docs.union(spark.createDataFrame([(None, None), (-1, ""), (-2, "a b"), (-2, "a b")], docs.schema))
    rows = packing.pack_documents(docs, TOKENIZER, capacity=500, keep_ids=True).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    want = sorted(
        zlib.crc32(np.array(plain.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes())
        for r in docs.collect()
    )
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r.ids_crc32 and len(r["ids"]) == 4 * r.length
        assert r.start == 500 * r.piece
        whole[r.doc_id].append((r.piece, bytes(r["ids"])))
        sequences[r.sequence_id].append((r.offset, r.length))
    twice = whole.pop(-2)
    got = [zlib.crc32(b"".join(x for _, x in sorted(p))) for p in whole.values()] + [zlib.crc32(x) for _, x in twice]
    assert sorted(got) == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 500
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 500 + 1


@needs_tokenizer
def test_sequences_stand_together_in_order(spark, sf001, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    monkeypatch.setattr(packing, "UNPACKED_AT_ONCE", 7)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    ended, current = set(), (None, 0)
    for r in packing.pack_documents(docs).collect():
        if r.sequence_id != current[0]:
            ended.add(current[0])
            current = (r.sequence_id, 0)
        assert r.sequence_id not in ended and r.offset == current[1]
        current = (r.sequence_id, r.offset + len(r["ids"]) // 4)


@needs_tokenizer
def test_checksums_are_those_of_the_placed_ids(spark, sf001, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    monkeypatch.setattr(packing, "unpacked_ids", lambda data, length: b"placed")
    assert {r.ids_crc32 for r in packing.packed_sequences(spark, sf001).collect()} == {zlib.crc32(b"placed")}
