"""Streaming jobs run to completion over the message tables, checked against batch results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quill.plans import streams as P
from quill.streaming import jobs as J
from tests.oracle import assert_same, duck


EXACT = [
    (P.stream_dedupe_choice, P.STREAM_DEDUPE_CHOICE_SQL),
    (P.streaming_wordcount, P.STREAMING_WORDCOUNT_SQL),
    (P.read_subscription_backlog, P.READ_SUBSCRIPTION_BACKLOG_SQL),
    (P.assign_message_windows, P.ASSIGN_MESSAGE_WINDOWS_SQL),
    (P.windowed_word_counts, P.WINDOWED_WORD_COUNTS_SQL),
    (P.read_topic_from_start, P.READ_TOPIC_FROM_START_SQL),
    (P.hourly_message_volume, P.HOURLY_MESSAGE_VOLUME_SQL),
    (P.sliding_window_word_counts, P.SLIDING_WINDOW_WORD_COUNTS_SQL),
    (P.windowed_top_words, P.WINDOWED_TOP_WORDS_SQL),
    (P.running_word_totals, P.RUNNING_WORD_TOTALS_SQL),
    (P.windowed_word_metrics, P.WINDOWED_WORD_METRICS_SQL),
    (P.stream_word_monitor, P.STREAM_WORD_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", EXACT[:4] + EXACT[6:7] + EXACT[9:10], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb_where_redeliveries_differ(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), odd_dir, sql) > 0


def test_published_counts_are_read_back_once(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    first = P.publish_word_counts(spark, sf001, output=out)
    ids = {r["message_id"] for r in first.select("message_id").collect()}
    again = P.publish_word_counts(spark, sf001, output=out)  # a restart
    assert len(ids) == first.count() == again.count() > 0
    assert not again.where("message_id IS NULL OR topic IS NULL OR publish_time IS NULL OR data IS NULL").count()
    with pytest.raises(ValueError):
        P.publish_word_counts(spark, sf001, topic="a", subscription="b")


def _unique_text(folder):
    _, rows = duck(folder, "SELECT message_id, topic, publish_time, received_at, data FROM text_messages ORDER BY received_at")
    seen = {}
    for m, topic, pt, rx, data in rows:
        seen.setdefault(m, (topic, pt, bytes(data)))
    return seen


def _words(text):
    return re.findall(r"(?:[^\W]|')+", text)


def _decoded(folder):
    out = {}
    for m, (topic, pt, data) in _unique_text(folder).items():
        try:
            out[m] = (topic, pt, data.decode("utf-8"))
        except UnicodeDecodeError:
            pass
    return out


def test_sliding_and_top_words_follow_windowed_counts(spark, sf001):
    tumbling = P.windowed_word_counts(spark, sf001)
    total = tumbling.agg(F.sum("n")).first()[0]
    sliding = P.sliding_window_word_counts(spark, sf001)
    assert sliding.agg(F.sum("n")).first()[0] == 4 * total
    top = P.windowed_top_words(spark, sf001).collect()
    assert max(r["rank"] for r in top) <= 3
    per_window = tumbling.groupBy("window_start", "word").agg(F.sum("n").alias("n"))
    best = {r["window_start"]: r["m"] for r in per_window.groupBy("window_start").agg(F.max("n").alias("m")).collect()}
    for r in top:
        if r["rank"] == 1:
            assert r["n"] == best[r["window_start"]]


def test_running_totals_equal_batch_counts(spark, sf001):
    got = {r["word"]: r["n"] for r in P.running_word_totals(spark, sf001).collect()}
    want = Counter()
    for topic, pt, text in _decoded(sf001).values():
        for w in _words(text):
            want[w] += 1
    assert sum(got.values()) == sum(want.values())
    assert len(got) == len(want)


def test_hourly_volume(spark, sf001):
    rows = P.hourly_message_volume(spark, sf001).collect()
    _, n = duck(sf001, "SELECT count(DISTINCT (topic, message_id)) FROM (SELECT topic, message_id FROM text_messages UNION ALL SELECT topic, message_id FROM json_messages)")
    assert sum(r["messages"] for r in rows) == n[0][0]


def test_word_metrics_and_monitor(spark, sf001):
    metrics = P.windowed_word_metrics(spark, sf001)
    counts = P.windowed_word_counts(spark, sf001)
    words = metrics.agg(F.sum("words")).first()[0]
    assert words == counts.agg(F.sum("n")).first()[0]
    distinct = metrics.agg(F.sum("distinct_words")).first()[0]
    assert distinct == counts.count()
    mon = P.stream_word_monitor(spark, sf001).first()
    assert mon["length_count"] == words == mon["short_words_count"] + mon["long_words_count"]
    assert mon["empty_messages"] == metrics.agg(F.sum("blank_messages")).first()[0]


def test_approx_distinct_per_hour(spark, sf001):
    got = {(r["topic"], r["hour_start"]): r for r in P.approx_distinct_words_per_hour(spark, sf001).collect()}
    exact = defaultdict(set)
    msgs = Counter()
    for topic, pt, text in _decoded(sf001).values():
        ws = _words(text)
        if ws:
            key = (topic, pt.replace(minute=0, second=0, microsecond=0, tzinfo=None))
            exact[key].update(ws)
            msgs[key] += 1
    assert set(got) == set(exact)
    for key, words in exact.items():
        assert abs(got[key]["distinct_estimate"] - len(words)) <= 0.05 * len(words)
        assert got[key]["messages"] == msgs[key]


def test_json_stream_jobs_match_batch(spark, sf001):
    from quill.plans import messages as M

    from tests.oracle import _norm

    table = P.stream_json_to_table(spark, sf001)
    batch = M.parse_json_payloads(spark, sf001)
    cols = table.columns
    assert Counter(_norm(tuple(r)) for r in table.collect()) == Counter(
        _norm(tuple(r)) for r in batch.select(cols).collect()
    )
    assert table.count() > 0
    per_minute = P.json_action_counts_per_minute(spark, sf001)
    assert per_minute.agg(F.sum("events")).first()[0] == batch.count()


def test_topic_from_start_once_per_message(spark, sf001):
    rows = P.read_topic_from_start(spark, sf001).collect()
    ids = [r["message_id"] for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(r["publish_time"].isoformat() >= "2026-03-05" for r in rows)


def test_tables_written_as_directories_stream_too(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in ("text_messages", "subscriptions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    from_dir = P.windowed_word_counts(spark, folder)
    from_file = P.windowed_word_counts(spark, sf001)
    assert from_dir.count() == from_file.count() > 0
    assert P.read_subscription_backlog(spark, folder).count() == P.read_subscription_backlog(spark, sf001).count()


def test_metrics_do_not_depend_on_micro_batches(spark, sf001, tmp_path):
    from quill.streaming import jobs as J
    from quill.streaming.sources import message_stream

    table = spark.read.parquet(f"{sf001}/text_messages.parquet")
    bounds = table.selectExpr("percentile_approx(unix_micros(received_at), array(0.33, 0.66)) q").first()["q"]
    part = F.when(F.unix_micros("received_at") <= bounds[0], 0).when(F.unix_micros("received_at") <= bounds[1], 1).otherwise(2)
    staged = tmp_path / "in"
    for i in range(3):
        table.where(part == i).coalesce(1).write.parquet(str(staged / f"part-{i:03d}"))

    def monitor(stream, name):
        J.word_monitor(stream.dropDuplicates(["message_id"]), str(tmp_path / name), str(tmp_path / f"{name}-ckpt"), log_words=False)
        return J.word_monitor_result(spark, str(tmp_path / name)).first().asDict()

    many = monitor(message_stream(spark, str(staged) + "/*", max_files_per_trigger=1), "many")
    one = monitor(message_stream(spark, sf001, "text_messages"), "one")
    assert many == one and many["length_count"] > 0


def test_sliding_windows_take_more_tasks_for_more_counts(spark, monkeypatch):
    monkeypatch.setattr(J, "SLIDING_ROWS", 100)
    at = F.timestamp_seconds(F.col("id") * 15 - 3000)  # on both sides of 1970
    counts = spark.range(1000).select(at.alias("window_start"), F.lit("w").alias("word"), F.lit(1).alias("n"))
    taken_back = counts.limit(1).select("window_start", F.lit("gone").alias("word"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("n"))
    sliding = J.sliding_from_tumbling(counts.union(taken_back))
    assert sliding.rdd.getNumPartitions() >= 40
    got = {r.start: r.n for r in sliding.select(F.unix_seconds("window_start").alias("start"), "n").collect()}
    assert got == {s: min(4, (s + 3060) // 15, (12000 - s) // 15) for s in range(-3045, 12000, 15)}
