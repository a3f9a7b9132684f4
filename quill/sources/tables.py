"""Readers for the Parquet tables a job works on.

Tables live in one folder as ``<folder>/<name>.parquet``. Readers select only
the columns a job needs, so the Parquet scan reads just those column chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` of ``folder``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def subscription_of(spark: SparkSession, folder: str, subscription: str) -> tuple[str, object]:
    """(topic, created_at) of one subscription.

    The subscriptions table holds one row per subscription name, so the lookup
    returns at most one small row to the driver.
    """
    rows = (
        read_table(spark, folder, "subscriptions", ["subscription", "topic", "created_at"])
        .where(F.col("subscription") == subscription)
        .select("topic", "created_at")
        .take(2)
    )
    if len(rows) != 1:
        raise ValueError(f"unknown or ambiguous subscription {subscription!r}")
    return rows[0]["topic"], rows[0]["created_at"]
