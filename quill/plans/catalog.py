"""Jobs over the plant catalogue, routed strings and person records.

Each job takes ``(spark, folder)`` and reads the named tables of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import records as R
from quill.operators.merged_table import read_merged
from quill.operators import routing as RT
from quill.operators.sinks import logged, overwrite_table, write_by_status, write_side_output
from quill.session import work_dir
from quill.sources.tables import read_table


def _plants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plants", ["plant_id", "icon", "name", "duration"])


def partitioned_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Every plant with ``partition``, its duration's position in the list of durations; NULL
    when the duration is missing or not listed."""
    listed = read_table(spark, folder, "plant_durations", ["duration", "position"])
    listed = listed.groupBy("duration").agg(F.min("position").cast("int").alias("partition"))
    plants = _plants(spark, folder)
    return plants.join(listed, "duration", "left").select(*plants.columns, "partition")


def partition_plants_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Every plant with ``partition`` = the position of its duration, NULL when unlisted.

    The rows are also written as one output folder per category
    (``partition=<position>``), the unlisted ones under a separate quarantine.
    """
    parted = partitioned_plants(spark, folder)
    base = work_dir(spark, "partition_plants_by_duration")
    write_side_output(parted.where(F.col("partition").isNotNull()), f"{base}/outputs", ["partition"])
    write_side_output(parted.where(F.col("partition").isNull()), f"{base}/quarantine")
    return parted


PARTITION_PLANTS_BY_DURATION_SQL = """
SELECT p.plant_id, p.icon, p.name, p.duration, d.position AS partition
FROM plants p LEFT JOIN plant_durations d ON p.duration = d.duration
"""


def plant_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """One frame per life-cycle category and a ``quarantine`` frame.

    The caller gets a dict, so the category names come to the driver.
    """
    rows = read_table(spark, folder, "plant_durations", ["duration", "position"]).orderBy("position").collect()
    cats = [(r["duration"], r["position"]) for r in rows]
    return RT.partition_outputs(RT.assign_partition(_plants(spark, folder), "duration", cats), cats)


def plant_partition_report(
    spark: SparkSession, folder: str, output: str | None = None, log: bool = True
) -> DataFrame:
    """Partitioned plants rendered as ``label: {"icon":...,"name":...,"duration":...}``.

    The lines are written as one output per category, ``<output>/lines/partition=<position>``,
    and each is logged where it is computed. Plants with a missing or unlisted duration go to
    ``<output>/quarantine``.
    """
    output = output or work_dir(spark, "plant_partition_report")
    plants = partitioned_plants(spark, folder)
    write_side_output(plants.where(F.col("partition").isNull()), f"{output}/quarantine")
    body = F.to_json(F.struct("icon", "name", "duration"), {"ignoreNullFields": "false"})
    report = plants.where(F.col("partition").isNotNull()).select(
        "plant_id",
        "partition",
        F.col("duration").alias("label"),
        F.concat("duration", F.lit(": "), body).alias("line"),
    )
    written = write_by_status(logged(report, "line") if log else report, f"{output}/lines", "partition")
    return written.select(*report.columns)


def plants_grouped_by_duration(spark: SparkSession, folder: str, log: bool = True) -> DataFrame:
    """(duration, plants, n): every plant of a duration in one list sorted by id, name, icon."""
    grouped = R.group_by_key(
        _plants(spark, folder), ["duration"], ["plant_id", "icon", "name"],
        sort_by=["plant_id", "name", "icon"], list_name="plants",
    )
    if not log:
        return grouped
    return logged(
        grouped.withColumn("_log", F.to_json(F.struct("duration", "plants"))), "_log"
    ).drop("_log")


def plant_counts_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """(category, position, plants, distinct_ids) with unlisted durations counted together."""
    parted = partitioned_plants(spark, folder)
    category = F.when(F.col("partition").isNull(), F.lit("unlisted")).otherwise(F.col("duration"))
    per_id = parted.groupBy(category.alias("category"), F.col("partition").alias("position"), "plant_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_id.groupBy("category", "position").agg(
        F.sum("rows").cast("long").alias("plants"), F.count(F.lit(1)).alias("distinct_ids")
    )


PLANT_COUNTS_BY_DURATION_SQL = """
SELECT coalesce(d.duration, 'unlisted') AS category, d.position AS position,
       CAST(count(*) AS BIGINT) AS plants, CAST(count(DISTINCT p.plant_id) AS BIGINT) AS distinct_ids
FROM plants p LEFT JOIN plant_durations d ON p.duration = d.duration
GROUP BY 1, 2
"""


def _route_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "route_inputs", ["input_id", "value"])


def route_values_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """(input_id, output, value): every input under ``main`` and, if tagged, under A, B or C."""
    return RT.route_by_prefix(_route_inputs(spark, folder))


_PREFIX_TAG = "CASE WHEN starts_with(value, 'A') THEN 'A' WHEN starts_with(value, 'B') THEN 'B' WHEN starts_with(value, 'C') THEN 'C' END"

ROUTE_VALUES_BY_PREFIX_SQL = f"""
SELECT input_id, 'main' AS output, value FROM route_inputs
UNION ALL
SELECT input_id, {_PREFIX_TAG} AS output, value FROM route_inputs WHERE {_PREFIX_TAG} IS NOT NULL
"""


def prefix_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(output, values, nulls, chars) per routed output, main included."""
    return RT.route_counts(RT.route_by_prefix(_route_inputs(spark, folder)))


PREFIX_ROUTE_COUNTS_SQL = f"""
SELECT output, CAST(count(*) AS BIGINT) AS "values", CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS chars
FROM ({ROUTE_VALUES_BY_PREFIX_SQL}) GROUP BY output
"""


def prefix_route_with_suffix(spark: SparkSession, folder: str, log: bool = True) -> DataFrame:
    """(input_id, output, value + '.xxx') for tagged inputs; each suffixed value is logged."""
    tagged = RT.route_by_prefix(_route_inputs(spark, folder), main=None)
    suffixed = RT.with_suffix(tagged, "value", ".xxx")
    if not log:
        return suffixed
    return logged(suffixed.withColumn("_log", F.concat_ws(": ", "output", "value")), "_log").drop("_log")


PREFIX_ROUTE_WITH_SUFFIX_SQL = f"""
SELECT input_id, {_PREFIX_TAG} AS output, value || '.xxx' AS value FROM route_inputs WHERE {_PREFIX_TAG} IS NOT NULL
"""


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_records")


def group_person_records_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, sends, loads, names) per id exactly as stored."""
    return _people(spark, folder).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.sort_array(F.collect_list("loaded_at")).alias("loads"),
        F.sort_array(F.collect_set("fullName")).alias("names"),
    )


GROUP_PERSON_RECORDS_BY_ID_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS sends, list_sort(list(loaded_at)) AS loads,
       coalesce(list_sort(list(DISTINCT fullName) FILTER (WHERE fullName IS NOT NULL)), []::VARCHAR[]) AS names
FROM person_records GROUP BY record_id
"""


def person_children(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each person's children list, with its 1-based position."""
    return R.person_children(_people(spark, folder))


PERSON_CHILDREN_SQL = """
SELECT record_id, fullName, CAST(generate_subscripts(children, 1) AS INTEGER) AS position, unnest(children) AS child
FROM person_records WHERE len(children) > 0
"""


def conform_person_records(
    spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Write the rows that fit the person schema to ``table`` (replacing its rows) and the
    others, with their reason, to ``quarantine``; returns the table."""
    base = work_dir(spark, "conform_person_records")
    kept, rejected = R.conform_person_records(_people(spark, folder))
    rejected.write.mode("overwrite").parquet(quarantine or f"{base}/quarantine")
    return overwrite_table(kept, table or f"{base}/person_table", R.CONFORMED_PERSON_SCHEMA)


CONFORM_PERSON_RECORDS_SQL = """
SELECT record_id, kind, fullName, age, gender, phoneNumber, coalesce(children, []::VARCHAR[]) AS children
FROM person_records
WHERE fullName IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(children, lambda c: c IS NULL)), false)
"""


def load_person_table(
    spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Build person records from every record id and replace the rows of ``table``.

    Non-numeric ids go to ``quarantine``. The required and repeated fields are
    checked on every row before it is written.
    """
    base = work_dir(spark, "load_person_table")
    ids = read_table(spark, folder, "person_records", ["record_id"])
    people, bad = R.build_person_records(ids)
    bad.write.mode("overwrite").parquet(quarantine or f"{base}/quarantine")
    return overwrite_table(R.assert_person_schema(people), table or f"{base}/person_table", R.PERSON_SCHEMA)


def merge_person_table(
    spark: SparkSession, folder: str, table: str | None = None, output: str | None = None
) -> DataFrame:
    """Merge the person records into ``table`` by record id: each id's latest valid record.

    The merged table is written as a new version to ``<output>/table``, so readers of
    ``table`` (none at first) are not disturbed; invalid records go, with their reason, to
    ``<output>/quarantine``.
    """
    output = output or work_dir(spark, "merge_person_table")
    current = spark.read.parquet(table) if table else None
    merged, rejected = R.merge_person_records(_people(spark, folder), current)
    write_side_output(rejected, f"{output}/quarantine")
    return overwrite_table(merged, f"{output}/table")


def person_record_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every version of each person's record, with the time it was valid.

    Valid records are kept in ``<output>/records``. Called again with the same ``output``, the
    job adds what the folder holds then, so the history covers all loads, in whatever order
    they came. Rejected records of each load go, with their reason, to ``<output>/quarantine``.
    """
    output = output or work_dir(spark, "person_record_history")
    rejected = R.keep_person_records(_people(spark, folder), f"{output}/records")
    rejected.write.mode("append").parquet(f"{output}/quarantine")
    return R.person_versions(read_merged(spark, f"{output}/records", R.PERSON_RECORD_SCHEMA))


def person_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """(reason, records): person records the table schema rejects, by first failing rule."""
    _, rejected = R.conform_person_records(_people(spark, folder))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


PERSON_REJECT_REASONS_SQL = """
SELECT CASE WHEN fullName IS NULL THEN 'missing_fullName' ELSE 'null_child' END AS reason, CAST(count(*) AS BIGINT) AS records
FROM person_records
WHERE fullName IS NULL OR coalesce(list_bool_or(list_transform(children, lambda c: c IS NULL)), false)
GROUP BY 1
"""
