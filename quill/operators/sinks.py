"""Sinks: named text outputs, replaced tables and row logging on executors."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG = logging.getLogger("quill")


def write_text_outputs(
    df: DataFrame,
    prefix: str,
    tags: Sequence[str],
    tag_col: str = "output",
    text_col: str = "line_text",
) -> dict[str, str]:
    """Write one text output per tag, at ``<prefix>-<tag>``, one ``text_col`` per line.

    ``df`` should be cheap to re-read (checkpointed or a table); each output is a
    filtered write. Returns the folder of each tag.
    """
    folders = {}
    for tag in tags:
        folder = f"{prefix}-{tag}"
        df.where(df[tag_col] == tag).select(text_col).write.mode("overwrite").text(folder)
        folders[tag] = folder
    return folders


def write_side_output(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a side output (quarantine, per-category outputs) as Parquet; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_by_status(df: DataFrame, path: str, status: str = "status") -> DataFrame:
    """Write every row once, partitioned by ``status``, and return the written rows.

    One pass produces all outputs of a job that sets rows aside (accepted rows and
    quarantined rows with their reason): each status is its own folder
    ``<path>/<status>=<value>``, and reading one status prunes to its folder.
    """
    df.write.mode("overwrite").partitionBy(status).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Create the Parquet table at ``path`` if absent and replace its rows with ``df``.

    Returns the table as read back. With ``schema`` the frame is first selected
    and cast to it, so the table always has the declared columns and types.
    """
    if schema is not None:
        # Cast only where the type differs; nullability is checked by the caller.
        current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        df = df.select(
            *[
                df[f.name] if current.get(f.name) == f.dataType.simpleString()
                else df[f.name].cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    df.write.mode("overwrite").parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def task_logger() -> logging.Logger:
    """The logger of a task; without settings of its own it writes to the executor's stderr."""
    logger = logging.getLogger("quill")
    if not logger.hasHandlers():
        logger.addHandler(logging.StreamHandler())
    if logger.getEffectiveLevel() > logging.INFO:
        logger.setLevel(logging.INFO)
    return logger


def _log_batches(label: str, column: str):
    def log_partition(batches: Iterable):
        logger = task_logger()
        for batch in batches:
            for value in batch.column(batch.schema.get_field_index(column)).to_pylist():
                if value is not None:
                    logger.info("%s%s", label, value)
            yield batch

    return log_partition


def logged(df: DataFrame, column: str, label: str = "") -> DataFrame:
    """Log each non-NULL value of ``column`` on the executor that computes it; rows pass unchanged.

    The log happens once per computation of the frame, where the rows are
    processed, as with printing inside a map. Arrow batches carry the rows, so
    the cost is one pass of the batch through Python.
    """
    return df.mapInArrow(_log_batches(label, column), df.schema)


def log_rows(df: DataFrame, label: str = "") -> None:
    """Log every row as JSON on the executors (an action), prefixed with ``label``."""
    from pyspark.sql import functions as F

    logged(df.select(F.to_json(F.struct(*df.columns)).alias("_row")), "_row", label).foreach(lambda _: None)
