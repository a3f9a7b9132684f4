"""Near-copy groups against comparing all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from quill.llm import near_copies


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes: dict, radius=4):
    group = {d: d for d in codes}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    docs = sorted(codes)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            if (codes[a] ^ codes[b]).bit_count() <= radius:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {d: top(d) for d in docs}


def test_groups_of_a_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    codes = {d.doc_id: plain_fingerprint(d.text) for d in docs}
    want = plain_groups(codes)
    rows = near_copies.fingerprint_groups(spark, sf001).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.fingerprint for r in rows} == {d: f"{c:016x}" for d, c in codes.items()}
    assert {r.doc_id: r.component_id for r in rows} == want
    kept = near_copies.keep_one_of_each(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("shard_rows", [5000, 20, 2])
def test_chains_of_close_codes_in_split_shards(spark, shard_rows):
    rng, codes = random.Random(4), {}
    for doc in range(400):
        near = rng.choice(list(codes.values())) if codes and rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            near ^= 1 << bit
        codes[doc] = near
    rows = [(d, c - (1 << 64) if c >> 63 else c) for d, c in codes.items()]
    frame = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    found = frame.join(near_copies.group_ids(frame, shard_rows=shard_rows), "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(codes)


def test_odd_rows(spark):
    rows = [(None, "a b c d e", 1), (None, "a b c d e", 1), (3, None, 2), (4, " ", 3), (4, " ", 3), (9, "A b C d e", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    got = near_copies.near_copy_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 9), (0, 9), (3, 3), (4, 3), (4, 3), (9, 9)]
    assert sorted(near_copies.keep_one_of_each(docs).collect()) == [(3, None, 2), (9, "A b C d e", 4)]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0
