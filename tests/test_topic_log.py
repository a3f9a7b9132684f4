"""Topics: every message once, whatever fails, and readers that go on where they stopped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quill.sources.tables import MESSAGE_SCHEMA
from quill.sources.topic_log import publish, publish_stream, published, subscribe
from quill.streaming.runner import append_to_folder

NOON = dt.datetime(2026, 3, 3, 12)


def _messages(spark, *ids):
    """Messages made up for the test."""
    rows = [(str(i), "t", NOON, NOON + dt.timedelta(seconds=i), b"\xff%d" % i) for i in ids]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(max(1, len(ids)))


def _ids(frame):
    return sorted(int(r.message_id) for r in frame.collect())


def _fail_at(message):
    @F.udf("string")
    def check(value):
        if value == message:
            raise RuntimeError("this message fails")
        return value

    return check.asNondeterministic()


def test_round_trip(spark, tmp_path):
    topic = str(tmp_path / "topic")
    assert published(spark, topic).collect() == []
    publish(_messages(spark, 1, 2, 3), topic)
    publish(_messages(spark), topic)
    publish(_messages(spark, 4), topic)
    assert sorted(published(spark, topic).collect()) == sorted(_messages(spark, 1, 2, 3, 4).collect())


def test_a_failed_publication_leaves_nothing(spark, tmp_path):
    topic = str(tmp_path / "topic")
    publish(_messages(spark, 1), topic)
    with pytest.raises(Exception, match="this message fails"):
        publish(_messages(spark, *range(2, 9)).withColumn("message_id", _fail_at("5")("message_id")), topic)
    assert _ids(published(spark, topic)) == [1]


def test_subscribers_go_on_where_they_stopped(spark, tmp_path):
    topic = str(tmp_path / "topic")
    publish(_messages(spark, 1, 2), topic)

    def read(name, position="earliest"):
        append_to_folder(subscribe(spark, topic, position), str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
        return _ids(spark.read.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / name)))

    assert read("a") == [1, 2] and read("late", "latest") == []
    publish(_messages(spark, 3), topic)
    publish(_messages(spark, 4, 5), topic)
    assert read("a") == read("b") == [1, 2, 3, 4, 5] and read("late", "latest") == [3, 4, 5]
    assert read("a") == [1, 2, 3, 4, 5]


def test_a_restarted_publisher_repeats_nothing(spark, tmp_path):
    source, topic, checkpoint = (str(tmp_path / name) for name in ("source", "topic", "checkpoint"))
    publish(_messages(spark, 1, 2), source)
    publish_stream(subscribe(spark, source), topic, checkpoint)
    publish(_messages(spark, *range(3, 9)), source)
    broken = subscribe(spark, source).withColumn("message_id", _fail_at("6")("message_id"))
    with pytest.raises(Exception, match="this message fails"):
        publish_stream(broken, topic, checkpoint)
    assert _ids(published(spark, topic)) == [1, 2]
    publish_stream(subscribe(spark, source), topic, checkpoint)
    assert _ids(published(spark, topic)) == list(range(1, 9))
    # A stop between the topic's commit and Spark's own makes Spark run the batch again.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for path in (last, last.with_name(f".{last.name}.crc")):
        path.unlink(missing_ok=True)
    publish_stream(subscribe(spark, source), topic, checkpoint)
    assert _ids(published(spark, topic)) == list(range(1, 9))
