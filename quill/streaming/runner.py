"""Starting streaming queries and the sinks they write to.

These sinks cover the jobs:

* ``append_to_folder``: Spark's file sink. Its commit log makes each micro-batch
  land exactly once, also across restarts from the checkpoint.
* ``per_batch``: ``foreachBatch`` writing each micro-batch's output under
  ``<folder>/batch_id=<id>`` with overwrite. A micro-batch replayed after a failure
  has the same id and the same input, so it replaces its own earlier files.
* ``read_batches``: reads those folders back, for example partial aggregates that a
  batch query merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def start(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with ``trigger``; with ``availableNow`` wait until the input is drained."""
    trigger = trigger or AVAILABLE_NOW
    query = writer.trigger(**trigger).start(path) if path else writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def append_to_folder(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, output_mode: str = "append"
) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode(output_mode).option("checkpointLocation", checkpoint)
    return start(writer, trigger, path)


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``path``."""
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def per_batch(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch (``foreachBatch``)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return start(writer, trigger)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the batch's own folder, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``path``, with ``batch_id``; none if absent."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
