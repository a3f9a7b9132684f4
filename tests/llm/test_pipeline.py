"""The corpus pipeline on whole and on odd tables."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_toxicity_stage_keeps_columns_of_any_name(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("toxicity", F.lit("own value"))
    kept = corpus_pipeline.drop_toxic(spark, docs, odd_dir)
    assert kept.schema == docs.schema
    assert {r.toxicity for r in kept.select("toxicity").collect()} == {"own value"}


def test_stages_keep_columns_and_shrink_the_corpus(spark, odd_dir, tmp_path):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == columns
            assert 0.5 * before < docs.count() <= before
            before = docs.count()
    assert docs.where("piece = 0").count() == before
    for r in docs.collect():
        assert len(r["ids"]) == 4 * r.length and zlib.crc32(r["ids"]) == r.ids_crc32
