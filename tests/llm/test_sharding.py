"""Shards hold every row once, in near-equal numbers and a random order."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quill.llm import sharding
from quill.session import work_dir


def test_every_row_once_and_equal_shards(spark, odd_dir):
    rows = sharding.shuffled_shards(spark, odd_dir).collect()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_order_is_shuffled_repeatable_and_keeps_columns(spark):
    rows = spark.range(5000).selectExpr("id", "'x' AS slot", "id % 3 AS row")
    first = sharding.shuffle_into_shards(rows, 4, seed=3, bucket_bytes=20_000).orderBy("shard", "slot").collect()
    again = sharding.shuffle_into_shards(rows, 4, seed=3, bucket_bytes=20_000).orderBy("shard", "slot").collect()
    assert first == again and len(first) == 5000
    ids = [r.id for r in first]
    inversions = sum(a > b for a, b in zip(ids, ids[1:]))
    assert 2200 < inversions < 2800
    equal = spark.range(1000).selectExpr("CAST(NULL AS BIGINT) AS id")
    counts = sharding.shuffle_into_shards(equal, 4).groupBy("shard").count().collect()
    assert sorted(map(tuple, counts)) == [(0, 250), (1, 250), (2, 250), (3, 250)]
    assert sharding.shuffle_into_shards(equal.limit(0)).count() == 0


def test_whole_documents_are_written_to_their_shards(spark, odd_dir, monkeypatch):
    paths = []
    monkeypatch.setattr(sharding, "work_dir", lambda *job: paths.append(work_dir(*job)) or paths[-1])
    monkeypatch.setattr(sharding.shuffle_into_shards, "__defaults__", (16, 1, 100_000))
    places = sharding.shuffled_shards(spark, odd_dir).select("doc_id", "shard", "slot").collect()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    written = spark.read.parquet(*paths)
    assert Counter(written.select(*docs.columns).collect()) == Counter(docs.collect())
    assert Counter(written.select("doc_id", "shard", "slot").collect()) == Counter(places)
    for shard in range(16):
        slots = []
        for file in sorted(Path(paths[0].removeprefix("file:")).glob(f"shard={shard}/*.parquet")):
            slots += pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(len(slots))) and slots


def test_equal_rows_scatter_over_buckets(spark):
    rows = spark.range(3000).selectExpr("IF(id < 2000, -1, id) AS id")
    sharded = sharding.shuffle_into_shards(rows, 4, bucket_bytes=10_000)
    assert Counter(r.id for r in sharded.collect()) == Counter([-1] * 2000 + [*range(2000, 3000)])
    held = sharded.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 5 and max(r["count"] for r in held) < 600
