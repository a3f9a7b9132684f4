"""Routing rows to named outputs: category partitions and prefix tags.

Routing is logical: each row gets an output label in one pass, and the named
outputs are filters over the labelled frame. Nothing is repartitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_lookup(categories: Sequence[tuple[str, int]]) -> Column:
    """A literal map from category name to its position."""
    pairs = []
    for name, position in categories:
        pairs += [F.lit(name), F.lit(int(position))]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")


def assign_partition(
    df: DataFrame,
    col: str,
    categories: Sequence[tuple[str, int]],
    out: str = "partition",
    unlisted: str = "null",
) -> DataFrame:
    """Add ``out`` = position of ``col`` among ``categories``, matched exactly.

    An unlisted or NULL value gets NULL (``unlisted="null"``, for a quarantine
    output) or fails the job (``unlisted="raise"``).
    """
    if unlisted not in ("null", "raise"):
        raise ValueError("unlisted must be 'null' or 'raise'")
    pos = F.when(F.col(col).isNotNull(), F.try_element_at(category_lookup(categories), F.col(col))).cast("int")
    if unlisted == "raise":
        message = F.concat(F.lit("value not in the category list: "), F.coalesce(F.col(col), F.lit("NULL")))
        pos = F.when(pos.isNull(), F.raise_error(message)).otherwise(pos)
    return df.withColumn(out, pos)


def partition_outputs(
    df: DataFrame, categories: Sequence[tuple[str, int]], out: str = "partition"
) -> dict[str, DataFrame]:
    """One frame per category, plus ``quarantine`` for rows without a partition."""
    outputs = {name: df.where(F.col(out) == int(pos)) for name, pos in categories}
    outputs["quarantine"] = df.where(F.col(out).isNull())
    return outputs


def prefix_tag(value: str | Column, prefixes: Sequence[str] = ("A", "B", "C")) -> Column:
    """The first prefix that ``value`` starts with, by code point; NULL if none."""
    v = F.col(value) if isinstance(value, str) else value
    tag = F.lit(None).cast("string")
    for p in reversed(prefixes):
        tag = F.when(v.startswith(p), F.lit(p)).otherwise(tag)
    return tag


def route_by_prefix(
    df: DataFrame,
    value: str = "value",
    keys: Sequence[str] = ("input_id",),
    prefixes: Sequence[str] = ("A", "B", "C"),
    main: str | None = "main",
    null_for_unmatched: bool = False,
) -> DataFrame:
    """(keys..., output, value): each input once under ``main`` and once more under its tag.

    With ``main=None`` only tagged rows are produced. ``null_for_unmatched`` also
    emits one extra ``main`` row with a NULL value for every untagged input.
    """
    tag = prefix_tag(value, prefixes)
    tagged = F.struct(tag.alias("output"), F.col(value).alias("value"))
    if main is None:
        return df.select(*keys, tag.alias("output"), F.col(value).alias("value")).where(
            F.col("output").isNotNull()
        )
    extra = F.struct(
        F.when(tag.isNull() & F.lit(null_for_unmatched), F.lit(main)).alias("output"),
        F.lit(None).cast("string").alias("value"),
    )
    rows = F.array(F.struct(F.lit(main).alias("output"), F.col(value).alias("value")), tagged, extra)
    return df.select(*keys, F.inline(F.filter(rows, lambda s: s["output"].isNotNull())))


def with_suffix(df: DataFrame, col: str = "value", suffix: str = ".xxx") -> DataFrame:
    """Append ``suffix`` to ``col`` (the reusable per-branch transform)."""
    return df.withColumn(col, F.concat(F.col(col), F.lit(suffix)))


def route_counts(routed: DataFrame, value: str = "value") -> DataFrame:
    """(output, values, nulls, chars) per output of a routed frame."""
    return routed.groupBy("output").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col(value).isNull()).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.length(value)), F.lit(0)).cast("long").alias("chars"),
    )
