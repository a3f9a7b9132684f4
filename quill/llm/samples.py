"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about_per_label(rows: DataFrame, label: str, most: int, total: int | None = None, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each label at most, picked by a hash of ``key``.

    Labels with fewer rows keep them all. With ``total``, no label gets more than an equal
    part of it, so many labels don't add up to more. The labels themselves must be few.
    """
    counts = rows.groupBy(label).count().collect()
    if total and counts:
        most = min(most, total / len(counts))
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[0]), F.lit(most / row["count"])).otherwise(share)
    place = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rows.where(place < share)


def id_remainder(column: str, divisor: int):
    """crc32 of an id written as text, modulo ``divisor``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
