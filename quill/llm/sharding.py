"""Shuffle a corpus into shards, however large it is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.session import work_dir
from quill.sources.tables import read_table

SHARDS = 16
BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    rows: DataFrame, shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``shard`` and ``slot``: a random order of all rows, dealt to ``shards`` in turn.

    First pass: seeded hashes scatter the rows evenly over buckets that fit in
    memory. Second pass: a Fisher-Yates shuffle of each bucket. The buckets one after
    the other are the new order; row p goes to shard p mod ``shards``, slot p div
    ``shards``, so shard counts differ by one at most. Whole rows move once, to their
    bucket. Where rows that are equal in every column would overfill one, they are
    numbered first, so that they scatter too.
    """
    columns = rows.columns
    equal = rows.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)]).alias("row"))
    keyed = equal.withColumn("key", F.xxhash64("row"))
    size = F.octet_length(F.to_json("row")) + 32
    alike = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"))
    crowded = (F.col("n") > 1) & (F.col("bytes") > bucket_bytes // 4)
    found = alike.agg(F.sum("bytes").alias("bytes"), F.count_if(crowded).alias("crowded")).first()
    buckets = max(1, math.ceil((found["bytes"] or 0) / bucket_bytes))
    numbered = keyed.select("row", "key", F.lit(1).cast("bigint").alias("copy"))
    if found["crowded"]:
        keys = F.broadcast(alike.where(crowded).select("key"))  # four per bucket at most
        counted = keyed.join(keys, "key", "left_semi").groupBy("row", "key").agg(F.count(F.lit(1)).alias("n"))
        copies = counted.select("row", "key", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("copy"))
        numbered = numbered.join(keys, "key", "left_anti").select("row", "key", "copy").union(copies)
    scattered = numbered.withColumn(
        "bucket", F.pmod(F.xxhash64("key", "copy", F.lit(seed)), F.lit(buckets)).cast("int")
    )
    # One small row per bucket: where it starts in the new order.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        scattered.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    # Sorted before the shuffle, and nothing is exchanged after it: a task that runs
    # again after a lost executor repeats the same order.
    gathered = (
        scattered.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("key", "copy", "row"))).alias("rows"))
    )
    shuffled = (
        gathered.join(F.broadcast(starts), "bucket")
        .sortWithinPartitions("bucket")
        .select("start", F.shuffle("rows", seed).alias("rows"))
        .select("start", F.posexplode("rows").alias("place", "one"))
    )
    place = F.col("start") + F.col("place")
    return shuffled.select(
        *[F.col(f"one.row.c{i}").alias(c) for i, c in enumerate(columns) if c not in ("shard", "slot")],
        (place % shards).cast("int").alias("shard"),
        F.floor(place / shards).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard: a file per bucket, in the order of slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards; every written document's size, text checksum, shard and slot."""
    path = work_dir(spark, "shards")
    write_shards(shuffle_into_shards(read_table(spark, folder, "documents")), path)
    text = F.coalesce(F.col("text"), F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
