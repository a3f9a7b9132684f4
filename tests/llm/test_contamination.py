"""Benchmark windows in documents, against a search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quill.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w = words(text)
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if names := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("shard_bytes", [4 << 20, 300])
def test_finds_every_window(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(contamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(5)
    vocabulary = ["a", "B", "é", "d1", "e"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 4, 7, 9])))) for i in range(25)]
    items += [(99, None), (98, items[3][1])]
    docs = [(i, "; ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(80)] + [(200, None)]
    found = contamination.find_contamination(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame(items, "item_id int, text string"),
        window=6,
    )
    want = brute_force(docs, items, 6)
    for row in found.collect():
        assert (row.n_words, sum(b - a for a, b in row.hits), row["items"]) == want[row.doc_id]


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    want = brute_force(docs, items, 10)
    rows = contamination.benchmark_hits(spark, sf001).collect()
    assert len(rows) == len(docs)
    for row in rows:
        n, hit, names = want[row.doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n, hit, len(names), hit > 0)
        assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()


def test_items_with_a_common_opening_stay_cheap():
    opening = b" ".join(b"w%d" % i for i in range(40))  # made up for the test
    items = [(str(i), opening + b" own%d" % i) for i in range(20_000)]
    owners = contamination.item_automaton(items)["owners"]
    assert sorted(map(len, owners.values())) == [1] * 20_000 + [20_000] * 31


def test_cuts_spans_and_drops_covered_documents(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, f"Kept—text,  {item.upper()}! and the rest of it stays as it is, word by word by word", "x")]
    docs += [(2, item, "y"), (3, None, None), (4, "", "z")]
    got = contamination.remove_contamination(
        spark.createDataFrame(docs, "doc_id int, text string, hits string"),
        spark.createDataFrame([("q", item)], "item_id string, text string"),
    )
    rest = "Kept—text,  ! and the rest of it stays as it is, word by word by word"
    assert sorted(got.collect(), key=lambda r: r[0]) == [
        (1, rest, "x"), (3, None, None), (4, "", "z")
    ]


@pytest.mark.parametrize("shard_bytes", [4 << 20, 40])
def test_texts_go_through_python_once_per_shard(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(contamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(contamination, "ROWS_AT_ONCE", 2)
    items = [(i, " ".join(f"{w}{i}" for w in "abcdefghij")) for i in range(4)]
    docs = [(i, f"{i} kept: {items[i % 4][1]}, then {items[(i + 1) % 4][1]}! " + "rest " * 30) for i in range(9)]
    got = contamination.remove_contamination(
        spark.createDataFrame(docs, "doc_id int, text string").coalesce(1),
        spark.createDataFrame(items, "item_id int, text string"),
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert sorted(map(tuple, got.collect())) == [(i, f"{i} kept: , then ! " + "rest " * 30) for i in range(9)]
