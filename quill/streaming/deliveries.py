"""Count each message of a stream once, by its earliest delivery, while deliveries keep coming.

A message may be delivered again, later or with another payload, and files may be read in any
order. A streaming aggregation keeps the delivery that counts for each message. Each micro-batch
yields ``change`` rows: 1 for a delivery that now counts, -1 for one that no longer does because
an earlier one turned up. Sums weighted by ``change`` therefore equal those over each message's
earliest delivery so far, and a restarted query reads new messages only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quill.operators.messages import DELIVERY_ORDER
from quill.sources.tables import MESSAGE_SCHEMA
from quill.streaming.runner import batch_folder, per_batch, read_batches, write_batch

CHANGE_SCHEMA = T.StructType(
    [*MESSAGE_SCHEMA.fields, T.StructField("change", T.IntegerType()), T.StructField("revised", T.BooleanType())]
)


def chosen_so_far(stream: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Per message its earliest delivery, and when the first and the last one were read.

    All rows of a micro-batch share one ``current_timestamp``, so ``chosen.seen = last`` tells
    whether the delivery that counts came with the latest micro-batch.
    """
    rest = [c for c in (*DELIVERY_ORDER, "message_id") if c not in key]
    seen = stream.select(*MESSAGE_SCHEMA.names, F.current_timestamp().alias("seen"))
    return seen.groupBy(*key).agg(
        F.min(F.struct(*rest, "seen")).alias("chosen"), F.min("seen").alias("first"), F.max("seen").alias("last")
    )


def per_change(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    key: tuple[str, ...] = ("message_id",),
) -> StreamingQuery:
    """Run ``handle(changes, batch_id)`` on the changes of every micro-batch.

    ``key`` tells messages apart. Changes have the message columns, ``change`` and ``revised``
    (whether the message had been counted before). They are kept in ``out/messages``, where the
    delivery to take back is looked up in the rare batch that revises a message.
    """
    log = f"{out}/messages"
    columns = MESSAGE_SCHEMA.names

    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = [F.col("chosen")[c].alias(c) if c not in key else F.col(c) for c in columns]
        revised = (F.col("first") < F.col("last")).alias("revised")
        counted = batch.where("chosen.seen = last").select(*kept, F.lit(1).alias("change"), revised)
        write_batch(counted, log, batch_id)
        counted = spark.read.schema(CHANGE_SCHEMA).parquet(batch_folder(log, batch_id))
        again = counted.where("revised").select(*key)
        if again.isEmpty():
            handle(counted, batch_id)
            return
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key]
        before = read_batches(spark, log, CHANGE_SCHEMA).where(F.col("batch_id") < batch_id).alias("old")
        last = before.join(again.alias("new"), same, "left_semi").groupBy(*key).agg(
            F.max_by(F.struct(*columns), "batch_id").alias("m")
        )
        taken_back = last.select("m.*", F.lit(-1).alias("change"), F.lit(True).alias("revised"))
        handle(counted.unionByName(taken_back), batch_id)

    return per_batch(chosen_so_far(stream, key), body, checkpoint, trigger, "update")


def per_message_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    key: tuple[str, ...] | None = None,
) -> StreamingQuery:
    """:func:`per_change`, or without ``key`` every row of the stream counted as it comes."""
    if key:
        return per_change(stream, handle, out, checkpoint, trigger, key)

    def as_they_come(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumns({"change": F.lit(1), "revised": F.lit(False)}).persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return per_batch(stream, as_they_come, checkpoint, trigger)
