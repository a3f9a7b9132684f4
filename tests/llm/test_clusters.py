"""Clusters against a plain computation with Python's integers."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import pytest

from quill.llm import clusters

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, components, scale, seed):
    kept = [
        (i, [math.floor(x * scale) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)
    ]
    by_hash = sorted(kept, key=lambda r: (sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = assigned()
    inertia = [sum(d for d, c in found if c == n) for n in range(len(centroids))]
    return sorted(
        (i if i is not None else -1, c, d, inertia[c], sum(inertia), tuple(centroids[c])) for (i, _), (d, c) in zip(kept, found)
    )


@pytest.mark.parametrize("block", [clusters.BLOCK, 7])
def test_equals_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(clusters, "BLOCK", block)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(5)], "old") for i in range(300)]
    rows += [(7, [0.25] * 5, None)] * 40 + [(None, [1.0] * 5, None), (8, None, None), (9, [], None), (10, [1.0] * 4, None)]
    rows += [(11, [1.0, None, 1.0, 1.0, 1.0], None), (12, [float("nan")] * 5, None), (13, [float("-inf")] * 5, None)]
    settings = {"rounds": 4, "components": 5, "scale": 64, "seed": 9}
    found = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=4, **settings).collect()
    got = sorted((-1 if r[0] is None else r[0], *r[1:5], tuple(r.centroid)) for r in found)
    assert got == plain_clusters(rows, 4, 4, 5, 64, 9)


def test_few_none_and_huge_vectors(spark):
    rows = [(1, [1e300, 0.0], None), (2, [-1e300, 0.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = clusters.cluster_vectors(vectors, components=2).collect()
    assert sorted(r.cluster for r in found) == [0, 1] and {r.distance for r in found} == {0}
    one = clusters.cluster_vectors(vectors, clusters=1, components=2).collect()
    assert {r.inertia for r in one} == {2 * clusters.LARGEST**2}
    assert clusters.cluster_vectors(vectors.limit(0), components=2).collect() == []
