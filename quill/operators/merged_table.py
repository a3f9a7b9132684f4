"""A keyed table that merges rewrite only where they have changes.

Rows are dealt over buckets by a hash of their key. Each bucket has two folders. A merge reads the
buckets that its changes fall into and writes the new rows of each to the folder that is not in
use, with a higher ``merge_id``. The folder with the highest one counts. A merge that is cut short
therefore leaves the table as it was, and doing it again under the same id changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.sources.paths import is_directory

BUCKETS = 64
_LAYOUT = [T.StructField("merge_id", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("side", T.IntegerType())]


def _stored(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows in use, with their layout columns; with ``before`` as of the merges below it."""
    full = T.StructType([*schema.fields, *_LAYOUT])
    if not is_directory(path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    if before is not None:
        rows = rows.where(F.col("merge_id") < before)
    # Two rows per bucket at most, whatever the table holds.
    newest = rows.groupBy("bucket").agg(F.max("merge_id").alias("merge_id"))
    return rows.join(F.broadcast(newest), ["bucket", "merge_id"], "left_semi")


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows; none if it doesn't exist yet."""
    return _stored(spark, path, schema).select(*schema.names)


def next_merge_id(spark: SparkSession, path: str) -> int:
    """An id above those of all merges so far."""
    if not is_directory(path):
        return 0
    last = spark.read.schema(T.StructType(_LAYOUT)).parquet(path).agg(F.max("merge_id")).first()[0]
    return 0 if last is None else last + 1


def merge_changes(
    changes: DataFrame,
    path: str,
    schema: T.StructType,
    key: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    merge_id: int,
    buckets: int = BUCKETS,
) -> None:
    """Replace the rows of all buckets that ``changes`` fall into by ``merge(old rows, changes)``.

    ``merge_id`` must grow from merge to merge. The number of buckets stays as it was when the
    table was made. Choose it so that one holds as much as a task may handle.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.hash(*key), F.lit(buckets))
    touched = [row[0] for row in changes.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets``
    if not touched:
        return
    old = _stored(spark, path, schema, merge_id).where(F.col("bucket").isin(touched))
    sides = {row["bucket"]: row["side"] for row in old.select("bucket", "side").distinct().collect()}
    free = F.create_map(*[F.lit(x) for b in touched for x in (b, 1 - sides.get(b, 1))])[F.col("bucket")]
    merged = merge(old.select(*schema.names), changes).select(*schema.names)
    placed = merged.withColumns({"merge_id": F.lit(merge_id).cast("bigint"), "bucket": bucket}).withColumn("side", free)
    (
        placed.repartition(len(touched), "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "side")
        .parquet(path)
    )
