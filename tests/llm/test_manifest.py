"""Manifests against a plain computation of the same trees."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quill.llm import manifest


def plain_tree(digests):
    """Root and, per leaf, the siblings of its way up, worked out level by level."""
    siblings, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for leaf, place in enumerate(at):
            run = runs[place // 3]
            siblings[leaf] += run[: place % 3] + run[place % 3 + 1 :]
            at[leaf] = place // 3
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return digests[0], siblings


def hashed(*values):
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 8, 9, 10, 28, 80, 81, 82, 200])
def test_sweeps_give_the_plain_tree(leaves):
    digests = [hashed(n) for n in range(leaves)]
    levels = manifest.height(leaves)
    root, children = manifest.sweep_up(digests, levels)
    proofs = manifest.sweep_down(children, leaves, levels, [])
    want = plain_tree(digests)
    assert root == want[0]
    assert ["".join(b + a for b, a in proof) for proof in proofs] == ["".join(s) for s in want[1]]


@pytest.mark.parametrize("steps", [1, 2, 6])
def test_manifest_of_groups(spark, monkeypatch, steps):
    monkeypatch.setattr(manifest, "STEPS", steps)
    monkeypatch.setattr(manifest, "SPAN", 3**steps)
    rng = random.Random(5)
    ids = rng.sample(range(-50, 1000), 120)
    rows = [(i, rng.choice([None, "", "b", "a", "é", "b", "b", "b"]), rng.choice([None, "", "x\ny", "ünï"])) for i in ids]
    rows += [(None, "b", "no id"), (5000, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("tree", F.lit("clash"))
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    result = manifest.with_proofs(docs.withColumn("leaf", leaf).withColumn("proof", F.lit(1)))
    found = {
        r.doc_id: r
        for r in result.withColumn("sha", manifest.proof_digest()).withColumn("folded", manifest.folded("leaf")).collect()
    }
    assert len(found) == len(rows)
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for group in groups:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[group] = (members, plain_tree([hashed(r[0], r[2]) for r in members]))
    root, above = plain_tree([trees[g][1][0] for g in groups])
    for group, upper in zip(groups, above):
        members, (subroot, siblings) = trees[group]
        for row, own in zip(members, siblings):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root, got.folded) == (hashed(row[0], row[2]), subroot, root, root)
            assert got.sha == sha256("".join(own + upper).encode()).hexdigest()
            assert got.tree == "clash" and got.text == row[2]


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.range(30).select(F.col("id").alias("doc_id"), (F.col("id") % 4).cast("string").alias("source"))
    docs = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id")))
    found = F.when(F.col("doc_id") == 7, manifest.row_digest(F.lit(8))).otherwise(F.col("leaf"))
    result = manifest.with_proofs(docs.withColumn("found", found))
    wrong = result.where(manifest.folded("found") != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [7]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 5, "doc_id bigint, source string, leaf string")
    found = manifest.with_proofs(docs).withColumn("folded", manifest.folded("leaf"))
    assert [r.folded == r.root for r in found.collect()] == [True] * 5
    assert manifest.with_proofs(docs.limit(0)).collect() == []
