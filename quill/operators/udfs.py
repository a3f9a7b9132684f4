"""User-code operators: flat maps, tagged flat maps and per-group reductions.

Use these when a step cannot be written with built-in column expressions. The
user function runs on executors over Arrow batches (``mapInArrow``), which hand it exact
integers and None for NULL, or over one key's rows, whole (``reduce_groups``) or one after the
other (``fold_groups``). Prefer the built-in operators where they
exist: they stay in generated JVM code, while these move rows through Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def flat_map_rows(
    df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to each row (as a dict); it yields 0..n output rows (dicts) of ``schema``.

    ``fn`` must be importable on executors or be a closure over picklable values.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)

    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = [out for rec in batch.to_pylist() for out in fn(rec)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, out_schema)


def flat_map_tagged(
    df: DataFrame,
    fn: Callable[[dict], Iterable[tuple[str, object]]],
    outputs: dict[str, T.DataType],
) -> dict[str, DataFrame]:
    """Run ``fn`` once per row; it yields (tag, value) pairs; one frame per declared tag.

    Outputs may differ in type: each tag has its own ``value`` column type. The
    user code runs in one pass; the per-tag frames are filters over it, so persist
    the result when several outputs are consumed.
    """
    fields = [T.StructField("tag", T.StringType())] + [
        T.StructField(f"v_{i}", t) for i, t in enumerate(outputs.values())
    ]
    slot = {tag: f"v_{i}" for i, tag in enumerate(outputs)}
    schema = T.StructType(fields)

    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                for tag, value in fn(rec):
                    if tag not in slot:
                        raise ValueError(f"undeclared output {tag!r}")
                    rows.append({"tag": tag, slot[tag]: value})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    tagged = df.mapInArrow(run, schema)
    return {tag: tagged.where(F.col("tag") == tag).select(F.col(col).alias("value")) for tag, col in slot.items()}


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to all rows of each key (``applyInPandas``).

    Every group is held in one task's memory, so use a built-in aggregate for
    counts, sums and the like; this is for reductions no aggregate expresses.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[Iterator[dict]], Iterable[dict]],
    schema: T.StructType | str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Apply ``fn`` to an iterator over each key's rows (as dicts) in ``order``; it yields rows of ``schema``.

    Rows come and go in Arrow batches and Spark's sort spills to disk, so a key may hold more rows
    than fit in memory. One task still works through a key alone: sum up a hot key's rows first.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = iter(fn(row for batch in batches for row in batch.to_pylist()))
        while rows := list(islice(made, batch_rows)):
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.groupBy(*keys).applyInArrow(run, out_schema)


TEXT_OUTPUTS = {"characters": "bigint", "numbers": "bigint", "words": "string"}


def text_values(text: str) -> Iterable[tuple[str, object]]:
    """A text's length, then its words in order, those of 1 to 18 digits as integers."""
    yield "characters", len(text)
    word = ""
    for sign in text + " ":
        if sign in "_'" or unicodedata.category(sign)[0] in "LN":
            word += sign
        elif word:
            whole = len(word) <= 18 and word.isascii() and word.isdigit()
            yield ("numbers", int(word)) if whole else ("words", word)
            word = ""


def emit_to_outputs(
    df: DataFrame, column: str, function: Callable[..., Iterable[tuple[str, object]]], outputs: dict[str, str], settings: dict | None = None
) -> DataFrame:
    """Each row joined with what ``function(value, **settings)`` emits for its ``column``.

    The function runs as a table function in a lateral join. It yields (output, value) pairs;
    ``outputs`` gives the type of each output, ``string`` or ``bigint``. Added columns: ``output``,
    ``position`` from 1, and ``value_text`` or ``value_integer``. Rows it emits nothing for go.
    """
    settings = settings or {}

    class Emit:
        def eval(self, value):
            for position, (output, emitted) in enumerate(function(value, **settings), 1):
                kind = outputs.get(output)
                if kind is None:
                    raise ValueError(f"undeclared output {output!r}")
                yield (output, position, emitted, None) if kind == "string" else (output, position, None, emitted)

    emit = F.udtf(Emit, returnType="output string, position bigint, value_text string, value_integer bigint", useArrow=True)
    return df.lateralJoin(emit(F.col(column).outer()))
