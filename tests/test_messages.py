"""Message and JSON event jobs: DuckDB statements, plain-Python versions and payload cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from quill.operators import messages as M
from quill.plans import messages as P
from tests.oracle import assert_same, duck

EXACT = [
    (P.dedupe_redelivered_messages, P.DEDUPE_REDELIVERED_MESSAGES_SQL),
    (P.message_latency_stats, P.MESSAGE_LATENCY_STATS_SQL),
    (P.late_arrivals, P.LATE_ARRIVALS_SQL),
    (P.topic_activity_sessions, P.TOPIC_ACTIVITY_SESSIONS_SQL),
    (P.redelivery_gaps, P.REDELIVERY_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _valid_utf8(b: bytes) -> str | None:
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_decode_matches_python(spark, odd_dir):
    got = Counter(tuple(r) for r in P.decode_text_payloads(spark, odd_dir).select("message_id", "text").collect())
    _, rows = duck(odd_dir, "SELECT message_id, data FROM text_messages")
    want = Counter((m, _valid_utf8(bytes(d))) for m, d in rows if _valid_utf8(bytes(d)) is not None)
    assert got == want
    assert sum(want.values()) < len(rows)


def _first_deliveries(folder, table):
    _, rows = duck(folder, f"SELECT message_id, topic, publish_time, received_at, data FROM {table}")
    best = {}
    for m, topic, pt, rx, data in rows:
        key = (rx, bytes(data))
        if m not in best or key < best[m][0]:
            best[m] = (key, (m, topic, pt, rx, bytes(data)))
    return [v for _, v in best.values()]


# Payloads made up for the test, with the expected first failing rule.
CASES = [
    (b'{"event_id":1}', None),
    (b'{"event_id":1,"event_id":2}', None),
    (b'{"value":NaN}', None),
    (b'{"value":1e400}', None),
    (b'  {"action":"a\\u00e9"}\n', None),
    (b"{'event_id':1}", "not_json"),
    (b"", "not_json"),
    (b'{"event_id":', "not_json"),
    (b'{"event_id":1} x', "not_json"),
    (b'[{"event_id":1}]', "not_object"),
    (b"null", "not_object"),
    (b'"text"', "not_object"),
    (b'{"event_id":1,"z":2}', "unknown_key"),
    (b'{"Event_id":1}', "unknown_key"),
    (b'{"device":{"os":"x","model":"y"}}', "unknown_key"),
    (b'{"event_id":"7"}', "wrong_type"),
    (b'{"event_id":1.0}', "wrong_type"),
    (b'{"event_id":1e3}', "wrong_type"),
    (b'{"event_id":true}', "wrong_type"),
    (b'{"user_id":99999999999999999999}', "wrong_type"),
    (b'{"value":"3"}', "wrong_type"),
    (b'{"tags":["a",1]}', "wrong_type"),
    (b'{"device":"ios"}', "wrong_type"),
    (b'{"action":5}', "wrong_type"),
    (b"a\xff", "not_utf8"),
]


def test_route_blank_messages(spark, odd_dir):
    rows = P.route_blank_messages(spark, odd_dir).collect()
    empties = [r for r in rows if r["output"] == "empty"]
    assert empties and all(r["position"] is None for r in empties)
    words = [r for r in rows if r["output"] == "words"]
    assert words and min(r["position"] for r in words) == 1


def test_route_blank_messages_match_python(spark, odd_dir):
    import regex

    ws = "".join(chr(c) for c in [*range(9, 14), *range(0x1C, 0x20), 0x85, 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    want = Counter()
    for m, _, _, _, data in _first_deliveries(odd_dir, "text_messages"):
        text = _valid_utf8(data)
        if text is None:
            continue
        if text.strip(ws) == "":
            want[(m, "empty", None, text)] += 1
        else:
            for i, w in enumerate(regex.findall(r"[\p{L}\p{N}_']+", text), 1):
                want[(m, "words", i, w)] += 1
    got = Counter(tuple(r) for r in P.route_blank_messages(spark, odd_dir).collect())
    assert got == want


def test_late_arrivals_within_one_busy_second(spark):
    # Made-up messages: all received in one second, two of them at the same microsecond.
    rows = [
        ("new", "t", "2026-03-05 12:05:00", "2026-03-05 12:06:00.000001"),
        ("old", "t", "2026-03-05 12:00:00", "2026-03-05 12:06:00.000002"),
        ("tie", "t", "2026-03-05 12:00:00", "2026-03-05 12:06:00.000001"),
        ("other", "u", "2026-03-05 12:00:00", "2026-03-05 12:06:00.000002"),
        ("n1", None, "2026-03-05 12:05:00", "2026-03-05 12:06:00"),
        ("n2", None, "2026-03-05 12:03:00", "2026-03-05 12:08:00"),
    ]
    frame = spark.createDataFrame(rows, "message_id string, topic string, p string, r string").selectExpr(
        "message_id", "topic", "CAST(p AS timestamp) AS publish_time", "CAST(r AS timestamp) AS received_at"
    )
    late = {r["message_id"]: r["lateness_seconds"] for r in M.late_arrivals(frame).collect()}
    assert late == {"old": 300.0, "n2": 120.0}


@pytest.mark.parametrize("capacity, buffer", [(None, None), (2, 3), (1, 0)])
def test_subscriber_load_minute_by_minute(spark, sf001, capacity, buffer):
    messages = P.both_message_tables(spark, sf001)
    first: dict[tuple, int] = {}
    for topic, message, at in messages.select("topic", "message_id", F.unix_micros("publish_time")).collect():
        first[topic, message] = min(at, first.get((topic, message), at))
    arrived: dict[str, Counter] = {}
    for (topic, _), at in first.items():
        arrived.setdefault(topic, Counter())[at // 60_000_000] += 1
    want = {}
    for topic, counts in arrived.items():
        minutes = range(min(counts), max(counts) + 1)
        speed = capacity or -(-sum(counts.values()) // len(minutes))
        room = 5 * speed if buffer is None else buffer
        waiting = 0
        for m in minutes:  # every minute, quiet ones too
            carried, left = waiting, max(0, waiting + counts[m] - speed)
            waiting = min(left, room)
            if counts[m]:
                want[topic, m] = (speed, carried, counts[m], carried + counts[m] - left, waiting, left - waiting)
    rows = M.subscriber_load(messages, capacity, buffer).withColumn("m", F.unix_micros("minute") / 60_000_000).collect()
    assert {(r.topic, r.m): tuple(r[2:8]) for r in rows} == want and len(rows) == len(want)
