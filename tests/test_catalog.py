"""Plants, routed strings and person records: DuckDB statements and brute-force checks."""

from __future__ import annotations

import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from quill.plans import catalog as P
from tests.oracle import assert_same, duck

EXACT = [
    (P.partition_plants_by_duration, P.PARTITION_PLANTS_BY_DURATION_SQL),
    (P.plant_counts_by_duration, P.PLANT_COUNTS_BY_DURATION_SQL),
    (P.route_values_by_prefix, P.ROUTE_VALUES_BY_PREFIX_SQL),
    (P.prefix_route_counts, P.PREFIX_ROUTE_COUNTS_SQL),
    (P.prefix_route_with_suffix, P.PREFIX_ROUTE_WITH_SUFFIX_SQL),
    (P.group_person_records_by_id, P.GROUP_PERSON_RECORDS_BY_ID_SQL),
    (P.person_children, P.PERSON_CHILDREN_SQL),
    (P.conform_person_records, P.CONFORM_PERSON_RECORDS_SQL),
    (P.person_reject_reasons, P.PERSON_REJECT_REASONS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_partition_report_lines(spark, odd_dir):
    got = sorted(tuple(r) for r in P.plant_partition_report(spark, odd_dir, log=False).collect())
    _, plants = duck(odd_dir, "SELECT plant_id, icon, name, duration FROM plants")
    cats = dict(duck(odd_dir, "SELECT duration, position FROM plant_durations")[1])
    want = []
    for pid, icon, name, duration in plants:
        if duration in cats:
            body = json.dumps({"icon": icon, "name": name, "duration": duration}, ensure_ascii=False, separators=(",", ":"))
            want.append((pid, cats[duration], duration, f"{duration}: {body}"))
    assert got == sorted(want)
    assert len(got) > 0


def test_plants_grouped(spark, odd_dir):
    rows = P.plants_grouped_by_duration(spark, odd_dir, log=False).collect()
    _, plants = duck(odd_dir, "SELECT plant_id, icon, name, duration FROM plants")
    assert sum(r["n"] for r in rows) == len(plants)
    groups = {}
    for pid, icon, name, duration in plants:
        groups.setdefault(duration, []).append((pid, name, icon))
    def nulls_first(t):
        return tuple((v is not None, v) for v in t)

    for r in rows:
        want = sorted(groups[r["duration"]], key=nulls_first)
        assert [(p["plant_id"], p["name"], p["icon"]) for p in r["plants"]] == want
    assert None in {r["duration"] for r in rows}


_WS = "".join(
    chr(c) for c in range(0x110000)
    if unicodedata.category(chr(c)).startswith("Z") or c == 0x85 or 9 <= c <= 13 or 0x1C <= c <= 0x1F
)


def _python_id_value(raw: str):
    s = raw.strip(_WS)
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all(unicodedata.decimal(ch, None) is not None for ch in body):
        return None
    return int(s)


def test_load_person_table_matches_python(spark, odd_dir):
    got = P.load_person_table(spark, odd_dir).collect()
    _, ids = duck(odd_dir, "SELECT record_id FROM person_records")
    want = []
    for (rid,) in ids:
        n = _python_id_value(rid)
        if n is None:
            continue
        want.append((f"kind{rid}", f"fullName{rid}", n * 10, "male", (n * 100, n * 100000), (f"child{rid}1", f"child{rid}2", f"child{rid}3")))
    norm = sorted((r["kind"], r["fullName"], r["age"], r["gender"], tuple(r["phoneNumber"]), tuple(r["children"])) for r in got)
    assert norm == sorted(want)
    assert 0 < len(got) < len(ids)


def test_load_person_table_twice_keeps_rows(spark, sf001, tmp_path):
    table = str(tmp_path / "people")
    first = P.load_person_table(spark, sf001, table=table).count()
    second = P.load_person_table(spark, sf001, table=table).count()
    assert first == second > 0


def test_person_schema_check_fails_on_null_name(spark):
    from quill.operators.records import assert_person_schema

    # made-up row for the test
    df = spark.createDataFrame([("k", None, 1, "g", None, ["a"])], "kind string, fullName string, age long, gender string, phoneNumber struct<areaCode:long,number:long>, children array<string>")
    with pytest.raises(Exception, match="missing_fullName"):
        assert_person_schema(df).collect()


def test_route_laws(spark, odd_dir):
    routed = P.route_values_by_prefix(spark, odd_dir)
    n_inputs = duck(odd_dir, "SELECT count(*) FROM route_inputs")[1][0][0]
    assert routed.where("output = 'main'").count() == n_inputs
    tagged = routed.where("output != 'main'")
    assert tagged.groupBy("input_id").count().where("count > 1").count() == 0
    assert tagged.where(~F.col("value").startswith(F.col("output"))).count() == 0


def test_unlisted_category_can_raise(spark):
    from quill.operators.routing import assign_partition

    # made-up rows for the test
    df = spark.createDataFrame([("annual",), ("weekly",)], "duration string")
    cats = [("annual", 0), ("biennial", 1), ("perennial", 2)]
    assert [r["partition"] for r in assign_partition(df, "duration", cats).collect()] == [0, None]
    with pytest.raises(Exception, match="weekly"):
        assign_partition(df, "duration", cats, unlisted="raise").collect()


def test_extra_null_rows_for_unmatched_are_opt_in(spark):
    from quill.operators.routing import route_by_prefix

    # made-up strings for the test
    df = spark.createDataFrame([(1, "Aaa"), (2, "no match"), (3, None)], "input_id long, value string")
    plain = route_by_prefix(df).collect()
    extra = route_by_prefix(df, null_for_unmatched=True).collect()
    assert len(plain) == 4 and len(extra) == 6
    assert sorted(r["input_id"] for r in extra if r["output"] == "main" and r["value"] is None) == [2, 3, 3]


def test_partitions_are_disjoint_and_complete(spark, odd_dir):
    outputs = P.plant_outputs(spark, odd_dir)
    total = duck(odd_dir, "SELECT count(*) FROM plants")[1][0][0]
    sizes = {name: df.count() for name, df in outputs.items()}
    assert sum(sizes.values()) == total
    assert sizes["quarantine"] > 0 and all(sizes[c] > 0 for c in ("annual", "biennial", "perennial"))
    for name, df in outputs.items():
        if name != "quarantine":
            assert df.where(F.col("duration") != name).count() == 0


def test_decimal_ids_of_any_script(spark):
    from quill.operators.records import decimal_id_value

    # made-up ids for the test: mathematical and full-width digits, Arabic-Indic, padding
    ids = ["\U0001D7CF\U0001D7D0", "１２", " -٣ ", "+", "12a", "\xa07　", "", "99999999999999999999"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r["n"] for r in df.select(decimal_id_value("id").alias("n")).collect()]
    assert got == [12, 12, -3, None, None, 7, None, None]


def test_small_fixtures(spark):
    from quill.operators import records as R
    from quill.operators import routing as RT

    # Made-up catalogue rows for the test.
    plants = spark.createDataFrame(
        [(7, None, "Basil", "annual"), (8, "x", "Thyme", "perennial"), (9, "x", "Dill", "annual"),
         (10, "y", "Angelica", "biennial"), (11, "y", "Moss", None), (12, "y", "Cress", "ANNUAL")],
        "plant_id long, icon string, name string, duration string",
    )
    cats = [("annual", 0), ("biennial", 1), ("perennial", 2)]
    parted = {r["name"]: r["partition"] for r in RT.assign_partition(plants, "duration", cats).collect()}
    assert parted == {"Basil": 0, "Thyme": 2, "Dill": 0, "Angelica": 1, "Moss": None, "Cress": None}
    groups = {r["duration"]: r["n"] for r in R.group_by_key(plants, ["duration"], ["plant_id"]).collect()}
    assert groups == {"annual": 2, "perennial": 1, "biennial": 1, None: 1, "ANNUAL": 1}

    strings = spark.createDataFrame(
        [(i, v) for i, v in enumerate(["Cedar", "ash", "Birch", "", "Alder", None, "Beech"])],
        "input_id long, value string",
    )
    routed = RT.with_suffix(RT.route_by_prefix(strings, main=None), "value", ".xxx").collect()
    assert sorted((r["output"], r["value"]) for r in routed) == [
        ("A", "Alder.xxx"), ("B", "Beech.xxx"), ("B", "Birch.xxx"), ("C", "Cedar.xxx")
    ]
    assert RT.route_by_prefix(strings).where("output = 'main'").count() == 7

    ids = spark.createDataFrame([(x,) for x in ["1", "2", "3", "4", "5", "03", "x"]], "record_id string")
    people, bad = R.build_person_records(ids)
    three = people.where("kind = 'kind3'").first()
    assert (three["fullName"], three["age"], three["gender"], tuple(three["phoneNumber"]), list(three["children"])) == (
        "fullName3", 30, "male", (300, 300000), ["child31", "child32", "child33"]
    )
    assert people.where("kind = 'kind03'").first()["age"] == 30
    assert [tuple(r) for r in bad.collect()] == [("x", "not_numeric")]
