"""Ordered packing: the best cuts, and every token once and in order."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from quill.llm import ordered_packing as packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def least_cost(at, price, capacity):
    """Every start tried for every end."""
    cost = [0]
    for n, end in enumerate(at[1:], 1):
        starts = [i for i in range(n) if end - at[i] <= capacity]
        cost.append(price[n] + min(cost[i] + padding(end - at[i], capacity) for i in starts))
    return cost[-1]


def test_cuts_have_the_least_cost(monkeypatch):
    monkeypatch.setattr(packing, "SHORTEST", 1)
    rng = random.Random(4)
    for _ in range(300):
        capacity = 2 ** rng.randint(2, 6)
        at = np.cumsum([0] + [rng.randint(1, capacity // 2) for _ in range(rng.randint(1, 60))])
        price = np.array([0] + [rng.choice([0, 1, 4, 9]) for _ in at[1:]])
        cuts = packing.best_cuts(at, price, capacity)
        prices = dict(zip(at.tolist(), price.tolist()))
        lengths = np.diff([0, *cuts])
        assert cuts[-1] == at[-1] and 0 < min(lengths) and max(lengths) <= capacity
        assert sum(prices[c] + padding(int(n), capacity) for c, n in zip(cuts, lengths)) == least_cost(
            at.tolist(), price.tolist(), capacity
        )


@needs_tokenizer
@pytest.mark.parametrize(("capacity", "stream"), [(4096, 1 << 20), (64, 3000)])
def test_every_token_once_and_in_order(spark, sf001, monkeypatch, capacity, stream):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "STREAM", stream)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    odd = [(-1, None), (-2, ""), (-3, "same " * 3), (-4, "x" * 9000 + " no stop " * 3000), (None, "no id. " * 4)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).coalesce(1)
    rows = packing.pack_in_order(docs, TOKENIZER, capacity).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    for doc in docs.collect():
        ids = plain.encode(doc.text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(p[1] for p in sorted(pieces[doc.doc_id])), "<u4").tolist() == ids
        assert {p[2] for p in pieces[doc.doc_id]} == {len(ids)}
    lengths = []
    for own in sequences.values():
        assert [offset for offset, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
        lengths.append(sum(n for _, n in own))
    assert max(lengths) <= capacity
    if capacity == packing.SEQUENCE:
        assert sum(padding(n, capacity) for n in lengths) <= 0.005 * sum(lengths)
    assert [r.doc_id for r in rows if not r.start] == [d.doc_id for d in docs.collect()]


@needs_tokenizer
def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, ids string")
    assert packing.pack_in_order(docs, TOKENIZER).collect() == []
