"""Batches over many tasks equal those of one plain pass."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quill.operators.batching import in_batches


@pytest.fixture
def many_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def plain_batches(sizes, most_rows, most_bytes):
    numbers, batch, rows, total = [], 0, 0, 0
    for size in sizes:
        if not rows or rows + 1 > most_rows or total + size > most_bytes:
            batch, rows, total = batch + 1, 0, 0
        rows, total = rows + 1, total + size
        numbers.append(batch)
    return numbers


@pytest.mark.parametrize(("most_rows", "most_bytes"), [(1, 50), (7, 10_000), (1000, 30), (5, 40)])
def test_equals_one_pass(spark, many_tasks, tmp_path, most_rows, most_bytes):
    rng = random.Random(most_rows)
    rows = [(rng.choice(["hot"] * 8 + ["b", None]), n, rng.choice([0, 1, 5, 9, 60])) for n in range(600)]
    frame = spark.createDataFrame(rows, "topic string, n bigint, size int").repartition(6)
    found = in_batches(frame, "topic", ["n"], "size", str(tmp_path / "sorted"), most_rows, most_bytes)
    assert found.select(F.shiftright("place", 33)).distinct().count() > 3
    got = {(r.topic, r.n): r.batch for r in found.collect()}
    for topic in ("hot", "b", None):
        own = [(n, size) for t, n, size in rows if t == topic]
        assert [got[topic, n] for n, _ in own] == plain_batches([s for _, s in own], most_rows, most_bytes)


def test_no_rows(spark, tmp_path):
    frame = spark.createDataFrame([], "topic string, n bigint, size int")
    assert in_batches(frame, "topic", ["n"], "size", str(tmp_path / "sorted"), 5, 5).collect() == []
