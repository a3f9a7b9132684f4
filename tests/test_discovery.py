"""Events and fields found in payloads without a declared schema, and per-day and per-minute reports."""

from __future__ import annotations

import datetime as dt

import pytest

from quill.functions.json_discovery import events_within
from quill.operators import messages as M
from quill.operators.records import merge_person_records
from quill.plans import messages as P
from quill.plans import text_lines as L
from quill.sources.tables import MESSAGE_SCHEMA
from tests.oracle import assert_same


def _at(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "text,ids",
    [
        ('[{"event_id": 1}, {"event_id": 2}]', [1, 2]),
        ('{"event_id": 1}{"event_id": 9223372036854775807} end', [1, 9223372036854775807]),
        ('broken { {"event_id": 3}', [3]),
        ('{"outer": {"event_id": 4}}', []),  # inside another object
        ('{} {"event_id": "five"} {', []),
        ("", []),
    ],
)
def test_events_within(text, ids):
    assert [e["event_id"] for e in events_within(text)] == ids


def test_waiting_per_minute(spark):
    waits = [("a", 0, 2.5), ("a", 9, 9), ("b", 0.5, 0.9), ("c", 0.5, 2), ("c", 0.1, 9)]
    rows = [(i, "t", _at(p), _at(r), bytearray()) for i, p, r in waits]
    got = [
        (int((r["minute"] - _at(0).replace(tzinfo=None)).total_seconds()) // 60, r["waiting"], r["oldest_seconds"])
        for r in M.waiting_per_minute(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("minute").collect()
    ]
    assert got == [(0, 1, 0.0), (1, 2, 60.0), (2, 1, 120.0)]


@pytest.mark.parametrize("job,sql", [
    (P.message_backlog_by_minute, P.MESSAGE_BACKLOG_BY_MINUTE_SQL),
    (L.file_word_tfidf, L.FILE_WORD_TFIDF_SQL),
], ids=["backlog", "tfidf"])
def test_matches_duckdb(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_recovered_events_were_rejected(spark, sf001, tmp_path):
    found = P.recover_rejected_events(spark, sf001, str(tmp_path / "out"))
    accepted = P.parse_json_payloads(spark, sf001)
    assert found.count() > 0 and found.join(accepted, "message_id").count() == 0
    assert spark.read.parquet(str(tmp_path / "out" / "status=no_event")).count() > 0


def test_merging_people_in_any_number_of_loads(spark):
    schema = (
        "record_id string, kind string, fullName string, age bigint, gender string, "
        "phoneNumber struct<areaCode:bigint,number:bigint>, children array<string>, loaded_at timestamp"
    )
    # People made up for this test.
    people = [
        ("7", "k", "Old Name", 30, None, (1, 2), ["x"], _at(0)),
        ("7", "k", "New Name", None, None, None, None, _at(5)),
        ("07", "k", "Other", 1, "f", (1, None), [], _at(1)),
        ("7", "k", None, 99, None, None, [], _at(9)),
        ("8", "k", "Tie", 1, None, None, ["a"], _at(2)),
        ("8", "k", "Tie", 1, None, None, ["a", "b"], _at(2)),
        (None, "k", "No Id", 1, None, None, ["a", None], _at(2)),
    ]
    whole, rejected = merge_person_records(spark.createDataFrame(people, schema))
    want = sorted(whole.collect(), key=str)
    assert [(r["record_id"], r["fullName"], r["age"], r["children"]) for r in want] == [
        ("07", "Other", 1, []), ("7", "New Name", None, []), ("8", "Tie", 1, ["a", "b"]),
    ]
    assert sorted(r["reason"] for r in rejected.collect()) == ["missing_fullName", "null_child"]
    table = None
    for part in (people[4:], people[:4], people):
        table, _ = merge_person_records(spark.createDataFrame(part, schema), table)
    assert sorted(table.collect(), key=str) == want
