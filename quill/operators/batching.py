"""Pack ordered rows into batches within limits, where each batch starts where the last one ended.

Where a batch ends depends on where it started, so a plain pass would take one task per key. Here
the rows of a key are sorted over many tasks. Each task works out, for every row that could be the
first to start a batch in its part, how the batches go on to the part's end. Only these summaries,
of bounded size, are followed in order; then each part numbers its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY = (
    "key string, part bigint, row_count bigint, byte_count bigint, ahead array<bigint>, "
    "batches array<bigint>, open_rows array<bigint>, open_bytes array<bigint>"
)
ENTRY = "key string, part bigint, batch bigint, open_rows bigint, open_bytes bigint"


def next_starts(sizes: np.ndarray, most_rows: int, most_bytes: int) -> np.ndarray:
    """For each row, if a batch starts there, the row that starts the next one."""
    ends = np.cumsum(sizes)
    rows = np.arange(len(sizes))
    full = np.searchsorted(ends, ends - sizes + most_bytes, "right")
    return np.maximum(rows + 1, np.minimum(rows + most_rows, full))


def joining(ends: np.ndarray, open_rows: int, open_bytes: int, most_rows: int, most_bytes: int) -> int:
    """How many of the next rows, of running size ``ends``, still join an open batch."""
    if not open_rows:
        return 0
    return max(0, min(most_rows - open_rows, int(np.searchsorted(ends, most_bytes - open_bytes, "right"))))


def in_batches(
    rows: DataFrame, key: str, order: list[str], size: str, path: str, most_rows: int, most_bytes: int
) -> DataFrame:
    """Add ``batch``, the number of a row's batch within its key, from 1, and ``place``, which orders rows.

    In ``order``, a row joins the current batch unless that would then hold more than
    ``most_rows`` rows or more than ``most_bytes`` of ``size``. A larger row is a batch of its
    own. A missing key is a key of its own. The sorted rows are written to ``path``.
    """
    spark: SparkSession = rows.sparkSession
    group = F.coalesce(F.concat(F.lit(":"), F.col(key).cast("string")), F.lit("")).alias("_key")
    ordered = rows.select("*", group, F.col(size).cast("bigint").alias("_size"))
    ordered = ordered.repartitionByRange("_key", *order).sortWithinPartitions("_key", *order)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("_part", F.shiftright("place", 33))

    def summarise(names: tuple, part: pa.Table) -> pa.Table:
        sizes = part.sort_by("place").column("_size").to_numpy()
        after = next_starts(sizes, most_rows, most_bytes).tolist()
        last, count = list(range(len(sizes))), [0] * len(sizes)
        for row in range(len(sizes) - 1, -1, -1):
            if after[row] < len(sizes):
                last[row], count[row] = last[after[row]], count[after[row]] + 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        open_at = np.array(last[: most_rows + 1])
        values = [ends[1 : most_rows + 2], count[: most_rows + 1], len(sizes) - open_at, ends[-1] - ends[open_at]]
        row = [names[0].as_py(), names[1].as_py(), len(sizes), int(ends[-1]), *values]
        return pa.table([pa.array([value]) for value in row], names=columns)

    def follow(parts: pa.Table) -> pa.Table:
        entries, batch, open_rows, open_bytes = [], 1, 0, 0
        for part in parts.sort_by("part").to_pylist():
            entries.append((part["key"], part["part"], batch, open_rows, open_bytes))
            start = joining(np.array(part["ahead"]), open_rows, open_bytes, most_rows, most_bytes)
            if start == part["row_count"]:
                open_rows, open_bytes = open_rows + start, open_bytes + part["byte_count"]
            else:
                batch += part["batches"][start] + (open_rows > 0)
                open_rows, open_bytes = part["open_rows"][start], part["open_bytes"][start]
        names = ["key", "part", "batch", "open_rows", "open_bytes"]
        return pa.table([pa.array(column) for column in zip(*entries)], names=names)

    def number(part: pa.Table, entry: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        if part.num_rows:
            batch, open_rows, open_bytes = (entry.column(c)[0].as_py() for c in ("batch", "open_rows", "open_bytes"))
            sizes = part.column("_size").to_numpy()
            row = joining(np.cumsum(sizes), open_rows, open_bytes, most_rows, most_bytes)
            after = next_starts(sizes, most_rows, most_bytes).tolist()
            starts = np.zeros(len(sizes), np.int64)
            first = row if open_rows else after[0]  # the first start after the batch that ``batch`` numbers
            while first < len(sizes):
                starts[first] = 1
                first = after[first]
            numbers = batch + np.cumsum(starts)
        else:
            numbers = np.zeros(0, np.int64)
        return part.append_column("batch", pa.array(numbers))

    columns = [field.split()[0] for field in SUMMARY.split(", ")]
    sizes = ordered.select("_key", "_part", "place", "_size")
    summaries = sizes.groupBy("_key", "_part").applyInArrow(summarise, SUMMARY)
    entries = summaries.groupBy("key").applyInArrow(follow, ENTRY)
    schema = T.StructType([*ordered.schema.fields, T.StructField("batch", T.LongType())])
    numbered = ordered.groupBy("_key", "_part").cogroup(entries.groupBy("key", "part")).applyInArrow(number, schema)
    return numbered.drop("_key", "_part", "_size")
