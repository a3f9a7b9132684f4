"""Record jobs: keyed grouping, nested person records, schema conformance.

The person table schema has a required ``fullName`` and a repeated
``children`` field whose elements may not be NULL. Parquet stores every column
as nullable, so the requirements are checked on the rows before writing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.functions.text import strip_white_space
from quill.operators.merged_table import merge_changes, next_merge_id

PHONE = T.StructType(
    [T.StructField("areaCode", T.LongType(), True), T.StructField("number", T.LongType(), True)]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), True),
        T.StructField("fullName", T.StringType(), False),
        T.StructField("age", T.LongType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("phoneNumber", PHONE, True),
        T.StructField("children", T.ArrayType(T.StringType(), containsNull=False), False),
    ]
)

CONFORMED_PERSON_SCHEMA = T.StructType(
    [T.StructField("record_id", T.StringType(), False), *PERSON_SCHEMA.fields]
)


def key_by(df: DataFrame, key: str | Column | None = None, value: str | Column | None = None) -> DataFrame:
    """(key, value): key a frame by a field (missing -> NULL), or by a constant.

    ``value`` defaults to the whole row as a struct. ``key_by(df, F.col("w"), F.lit(1))``
    gives the (word, 1) pairs of a count.
    """
    if key is None:
        k = F.lit(None)
    elif isinstance(key, str):
        k = F.col(key) if key in df.columns else F.lit(None)
    else:
        k = key
    v = F.struct(*df.columns) if value is None else (F.col(value) if isinstance(value, str) else value)
    return df.select(k.alias("key"), v.alias("value"))


def group_by_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], sort_by: Sequence[str] | None = None,
    list_name: str = "values",
) -> DataFrame:
    """(keys..., list_name, n): every row's ``values`` of a key as one sorted list.

    NULL keys form their own group and NULL fields are kept inside the structs.
    The list is ordered by ``sort_by`` (nulls first), which defaults to ``values``.
    The list of a key is one row, so a key's group must fit in a task's memory;
    use an aggregate instead when only counts or sums are needed.
    """
    order = list(sort_by or values)
    rest = [v for v in values if v not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(packed)).alias("_sorted"), F.count(F.lit(1)).alias("n")
    ).select(
        *keys,
        F.transform("_sorted", lambda s: F.struct(*[s[c].alias(c) for c in values])).alias(list_name),
        "n",
    )


def person_violation(df: DataFrame) -> Column:
    """First reason a person row breaks the table schema, or NULL.

    ``missing_fullName`` for a NULL required name, else ``null_child`` for a NULL
    element in the repeated children field.
    """
    return (
        F.when(F.col("fullName").isNull(), F.lit("missing_fullName"))
        .when(F.exists(F.coalesce(F.col("children"), F.array()), lambda c: c.isNull()), F.lit("null_child"))
        .otherwise(F.lit(None).cast("string"))
    )


def conform_person_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rows that fit the person schema, and the others with ``reason``.

    Kept rows change only in that a NULL children list becomes an empty list.
    """
    tagged = df.withColumn("reason", person_violation(df))
    kept = tagged.where(F.col("reason").isNull()).select(
        "record_id",
        "kind",
        "fullName",
        "age",
        "gender",
        "phoneNumber",
        F.coalesce(F.col("children"), F.array().cast("array<string>")).alias("children"),
    )
    rejected = tagged.where(F.col("reason").isNotNull())
    return kept, rejected


def merge_person_records(arriving: DataFrame, table: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(merged, rejected): ``table`` with each arriving person's latest valid record put in.

    A record replaces its id's row whole, if it was loaded later; among records loaded at the
    same time the greatest by its columns stays, so neither the order nor the number of loads
    matters. Ids that don't arrive keep their row.
    """
    tagged = arriving.withColumn("reason", person_violation(arriving))
    columns = ["loaded_at", "kind", "fullName", "age", "gender", "phoneNumber", "children"]
    valid = tagged.where(F.col("reason").isNull()).withColumn(
        "children", F.coalesce("children", F.array().cast("array<string>"))
    ).select("record_id", *columns)
    if table is not None:
        valid = valid.unionByName(table.select(*valid.columns))
    latest = valid.groupBy("record_id").agg(F.max(F.struct(*columns)).alias("_r"))
    merged = latest.select("record_id", *[F.col("_r")[c].alias(c) for c in [*columns[1:], "loaded_at"]])
    return merged, tagged.where(F.col("reason").isNotNull())


VERSION_COLUMNS = ["kind", "fullName", "age", "gender", "phoneNumber", "children"]
PERSON_RECORD_SCHEMA = T.StructType([T.StructField("record_id", T.StringType()), *PERSON_SCHEMA, T.StructField("loaded_at", T.TimestampType())])


def keep_person_records(arriving: DataFrame, table: str) -> DataFrame:
    """Add each person's valid records to the table at ``table``, one per loading time; returns the
    rejected ones. Only the buckets of the table that hold arriving people are rewritten."""

    def one_each(old: DataFrame, new: DataFrame) -> DataFrame:
        record = F.max(F.struct(*VERSION_COLUMNS)).alias("r")
        return old.unionByName(new).groupBy("record_id", "loaded_at").agg(record).select("record_id", "loaded_at", "r.*")

    tagged = arriving.withColumn("reason", person_violation(arriving))
    valid = tagged.where(F.col("reason").isNull()).withColumn("children", F.coalesce("children", F.array().cast("array<string>")))
    valid = valid.select(*PERSON_RECORD_SCHEMA.names)
    merge_id = next_merge_id(arriving.sparkSession, table)
    merge_changes(valid, table, PERSON_RECORD_SCHEMA, ["record_id"], one_each, merge_id)
    return tagged.where(F.col("reason").isNotNull())


def person_versions(records: DataFrame) -> DataFrame:
    """(record_id, version, columns, valid_from, valid_to): a person's records without those that
    repeat the one before, each with the time from which and until which it was valid."""
    person = Window.partitionBy("record_id").orderBy("loaded_at")
    now = F.struct(*VERSION_COLUMNS)
    changed = records.withColumn("_before", F.lag(now).over(person)).where(~F.col("_before").eqNullSafe(now))
    return changed.select(
        "record_id",
        F.row_number().over(person).cast("bigint").alias("version"),
        *VERSION_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(person).alias("valid_to"),
    )


def assert_person_schema(df: DataFrame) -> DataFrame:
    """Fail the job on the first row that breaks the required or repeated fields.

    The check is folded into the required column itself, so column pruning can
    never drop it while the column is written.
    """
    violation = person_violation(df)
    return df.withColumn(
        "fullName",
        F.when(
            violation.isNotNull(),
            F.raise_error(F.concat(F.lit("person row breaks the table schema: "), violation)),
        ).otherwise(F.col("fullName")),
    )


@lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, from Python's tables."""
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def decimal_id_value(id_col: str | Column) -> Column:
    """Integer value of an id made of white space, an optional sign and decimal digits
    of any script; NULL for anything else and for values beyond 64 bits."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    src, dst = _decimal_digits()
    ascii_form = F.translate(strip_white_space(c), src, dst)
    return F.when(ascii_form.rlike(r"\A[+-]?[0-9]+\z"), ascii_form.try_cast("bigint"))


def build_person_records(df: DataFrame, id_col: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """(people, quarantine) built from ids: kind, fullName, age, gender, phoneNumber, children.

    For an id with integer value N: age N*10, phone (N*100, N*100000), three
    children ``child<id>1..3``. Text fields use the id exactly as given. Ids that
    are not decimal integers, or whose values overflow 64 bits, go to quarantine.
    """
    with_n = df.select(F.col(id_col).alias("id"), decimal_id_value(id_col).alias("N"))
    age = F.try_multiply(F.col("N"), F.lit(10).cast("long"))
    area = F.try_multiply(F.col("N"), F.lit(100).cast("long"))
    number = F.try_multiply(F.col("N"), F.lit(100000).cast("long"))
    built = with_n.select(
        "id",
        F.concat(F.lit("kind"), "id").alias("kind"),
        F.concat(F.lit("fullName"), "id").alias("fullName"),
        age.alias("age"),
        F.lit("male").alias("gender"),
        F.struct(area.alias("areaCode"), number.alias("number")).alias("phoneNumber"),
        F.array(*[F.concat(F.lit("child"), "id", F.lit(str(i))) for i in (1, 2, 3)]).alias("children"),
        F.when(F.col("N").isNull(), F.lit("not_numeric"))
        .when(number.isNull(), F.lit("out_of_range"))
        .alias("reason"),
    )
    people = built.where(F.col("reason").isNull()).select(*[f.name for f in PERSON_SCHEMA.fields])
    quarantine = built.where(F.col("reason").isNotNull()).select(F.col("id").alias("record_id"), "reason")
    return people, quarantine


def person_children(df: DataFrame) -> DataFrame:
    """(record_id, fullName, position, child): one row per list element, NULL elements kept."""
    return df.select(
        "record_id", "fullName", F.posexplode("children").alias("_pos", "child")
    ).select("record_id", "fullName", (F.col("_pos") + 1).cast("int").alias("position"), "child")
