"""Streams stopped and restarted from their checkpoints write no row twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time


import pytest
from pyspark.sql import functions as F

from quill.plans import streams as P
from quill.sources.tables import MESSAGE_SCHEMA
from quill.streaming import jobs as J
from quill.streaming.runner import AVAILABLE_NOW, append_to_folder
from quill.streaming.sources import message_stream, unique_messages
from tests.oracle import assert_same, spark_rows

T0 = dt.datetime(2026, 3, 3, 12, 0, tzinfo=dt.timezone.utc)

# Made-up deliveries: (file, message_id, seconds after T0, payload). m2 is delivered
# again in a later file; m4 and m6 are rejected.
DELIVERIES = [
    (0, "m1", 0, b'{"event_id":1,"user_id":7,"action":"open","value":1.5}'),
    (0, "m2", 1, b'{"event_id":2,"user_id":7,"action":"close"}'),
    (1, "m3", 2, b'{"event_id":3,"user_id":8,"tags":["a"]}'),
    (1, "m4", 3, b"{'event_id':4}"),
    (2, "m2", 1, b'{"event_id":2,"user_id":7,"action":"close"}'),
    (2, "m5", 4, b'{"event_id":5,"device":{"os":"x","version":"1"}}'),
    (2, "m6", 5, b'{"event_id":"6"}'),
]


def _write_files(spark, folder):
    for f in sorted({d[0] for d in DELIVERIES}):
        rows = [
            (m, "t", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + 1), bytearray(p))
            for ff, m, s, p in DELIVERIES
            if ff == f
        ]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{f:03d}")


def test_json_table_restart(spark, tmp_path):
    staged = tmp_path / "staged"
    _write_files(spark, str(staged))
    live = tmp_path / "live"
    live.mkdir()
    table = "restart_events"
    spark.sql(f"DROP TABLE IF EXISTS {table}")

    def run():
        stream = unique_messages(message_stream(spark, str(live) + "/*", max_files_per_trigger=1))
        J.json_to_table(spark, stream, table, str(tmp_path / "table"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"), AVAILABLE_NOW)

    shutil.copytree(staged / "part-000", live / "part-000")
    run()
    assert spark.table(table).count() == 2
    for name in ("part-001", "part-002"):
        shutil.copytree(staged / name, live / name)
    run()
    run()
    events = sorted(r["event_id"] for r in spark.table(table).collect())
    assert events == [1, 2, 3, 5]
    reasons = sorted(r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert reasons == ["not_json", "wrong_type"]
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_loads_from_two_checkpoints_add_up(spark, tmp_path):
    _write_files(spark, str(tmp_path / "in"))
    table = "added_events"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    for load in ("first", "second"):
        stream = unique_messages(message_stream(spark, str(tmp_path / "in") + "/*"))
        J.json_to_table(
            spark, stream, table, str(tmp_path / "table"), str(tmp_path / "quarantine"), str(tmp_path / load), AVAILABLE_NOW
        )
    assert sorted(r["event_id"] for r in spark.table(table).collect()) == [1, 1, 2, 2, 3, 3, 5, 5]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 4
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_reads_files_of_any_age(spark, tmp_path):
    _write_files(spark, str(tmp_path / "staged"))
    live = tmp_path / "live"
    live.mkdir()

    def read():
        append_to_folder(message_stream(spark, f"{live}/*"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        return spark.read.parquet(str(tmp_path / "out")).count()

    shutil.copytree(tmp_path / "staged" / "part-000", live / "part-000")
    before = read()
    shutil.copytree(tmp_path / "staged" / "part-001", live / "part-001")
    old = time.time() - 30 * 86400
    for path in (live / "part-001").iterdir():
        os.utime(path, (old, old))
    assert read() > before


def test_running_totals_restart(spark, tmp_path):
    staged = tmp_path / "staged"
    rows = [
        (0, "a", 0, b"x y"),
        (1, "b", 5, b"y z"),
        (1, "a", 0, b"x y"),
        (2, "c", 9, b"x"),
    ]
    for f in sorted({r[0] for r in rows}):
        data = [
            (m, "t", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + f), bytearray(p))
            for ff, m, s, p in rows
            if ff == f
        ]
        spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(staged / f"part-{f:03d}"))
    live = tmp_path / "live"
    live.mkdir()

    def run():
        stream = unique_messages(message_stream(spark, str(live) + "/*", max_files_per_trigger=1))
        J.running_word_totals(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))

    shutil.copytree(staged / "part-000", live / "part-000")
    run()
    for name in ("part-001", "part-002"):
        shutil.copytree(staged / name, live / name)
    run()
    rows = J.running_word_totals_result(spark, str(tmp_path / "out")).collect()
    got = {r["word"]: (r["n"], r["last_publish_time"]) for r in rows}
    assert len(got) == len(rows)
    assert {w: n for w, (n, _) in got.items()} == {"x": 2, "y": 2, "z": 1}
    assert got["x"][1] == (T0 + dt.timedelta(seconds=9)).replace(tzinfo=None)
    buckets = [p for p in (tmp_path / "out" / "totals").iterdir() if p.name.startswith("bucket=")]
    assert all(len(list(bucket.iterdir())) <= 2 for bucket in buckets)  # the totals in use and those before


@pytest.fixture(scope="module")
def halves(spark, odd_dir, tmp_path_factory):
    """The tables with the messages in two parts; in either there are deliveries made before
    and after those of the same message in the other."""
    root = tmp_path_factory.mktemp("halves")
    spark.read.parquet(f"{odd_dir}/subscriptions.parquet").write.parquet(str(root / "subscriptions.parquet"))
    for name in ("text_messages", "json_messages"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet").withColumn("part", F.pmod(F.hash("received_at", "data"), F.lit(2)))
        for part in (0, 1):
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(root / f"{part}" / name))
    return root


def _deliver(halves, part, folder):
    """Add the files of one part to the message tables of ``folder``."""
    for name in ("text_messages", "json_messages"):
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for path in (halves / str(part) / name).glob("part-*.parquet"):
            shutil.copy(path, folder / f"{name}.parquet")
    if not part:
        shutil.copytree(halves / "subscriptions.parquet", folder / "subscriptions.parquet")


RESUMED = [
    (P.windowed_word_counts, P.WINDOWED_WORD_COUNTS_SQL),
    (P.windowed_word_metrics, P.WINDOWED_WORD_METRICS_SQL),
    (P.hourly_message_volume, P.HOURLY_MESSAGE_VOLUME_SQL),
    (P.stream_word_monitor, P.STREAM_WORD_MONITOR_SQL),
    (P.streaming_wordcount, P.STREAMING_WORDCOUNT_SQL),
    (P.read_subscription_backlog, P.READ_SUBSCRIPTION_BACKLOG_SQL),
    (P.stream_dedupe_choice, P.STREAM_DEDUPE_CHOICE_SQL),
]


@pytest.mark.parametrize(("job", "sql"), RESUMED, ids=[j.__name__ for j, _ in RESUMED])
def test_resumed_jobs_equal_one_run(spark, halves, odd_dir, tmp_path, job, sql):
    for part in (0, 1):
        _deliver(halves, part, tmp_path)
        result = job(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert assert_same(result, odd_dir, sql) > 0


def test_resumed_totals_and_loads(spark, halves, odd_dir, tmp_path):
    table = "resumed_events"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    settings = {"table": table, "trigger": AVAILABLE_NOW, "output": str(tmp_path / "events")}
    for part in (0, 1):
        _deliver(halves, part, tmp_path)
        totals = P.running_word_totals(spark, str(tmp_path), output=str(tmp_path / "totals"))
        events = P.stream_json_to_table(spark, str(tmp_path), **settings)
    want = P.running_word_totals(spark, odd_dir)
    assert {r.word: r.n for r in totals.collect()} == {r.word: r.n for r in want.collect()}
    loaded = events.count()
    assert P.stream_json_to_table(spark, str(tmp_path), **settings).count() == loaded > 0
    spark.sql(f"DROP TABLE {table}")


def test_changed_counts_are_published_as_corrections(spark, halves, odd_dir, tmp_path):
    source = {"topic": P.TEXT_TOPIC, "start": "2026-01-01T00:00:00Z", "output": str(tmp_path / "out")}
    _deliver(halves, 0, tmp_path)
    before = P.publish_word_counts(spark, str(tmp_path), output_topic="a", **source).count()
    _deliver(halves, 1, tmp_path)
    want = P.publish_word_counts(spark, odd_dir, topic=P.TEXT_TOPIC, start="2026-01-01T00:00:00Z")
    _, rows = spark_rows(want.select("message_id", "data"))
    for topic in ("a", "b"):
        messages = P.publish_word_counts(spark, str(tmp_path), output_topic=topic, **source)
        newest = {}
        for message, data in sorted(((r.message_id.split("/") + ["0"])[:3], bytes(r.data)) for r in messages.collect()):
            number = int(message[2])
            newest[message[0], message[1]] = max(newest.get((message[0], message[1]), (-1, b"")), (number, data))
        counts = {f"{w}/{word}": data for (w, word), (_, data) in newest.items() if not data.endswith(b": 0")}
        assert counts == {m: bytes(data) for m, data in rows}
        assert messages.count() > before if topic == "a" else messages.count() == len(rows)
