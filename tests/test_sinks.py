"""Publishing, encoding, row logging and batch/stream agreement of the event counts."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F
from quill.operators.sinks import log_rows, logged
from quill.sources.tables import MESSAGE_SCHEMA
from quill.sources.topic_log import published, subscribe
from quill.streaming import jobs as J
from quill.streaming.runner import append_to_folder
from quill.streaming.sources import message_stream, unique_messages


def test_publish_encoded_payloads_once(spark, tmp_path):
    src = tmp_path / "in"
    t0 = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    # made-up messages for the test
    rows = [(f"m{i}", "t", t0, t0, bytearray(f"w{i}".encode())) for i in range(5)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / "part-000"))
    stream = message_stream(spark, str(src) + "/*")
    texts = J.encode_messages(stream.select(F.upper(J.utf8_text("data")).alias("text")), "text")
    for _ in range(2):
        J.publish_messages(texts, str(tmp_path / "topic"), str(tmp_path / "ckpt"))
    got = sorted(bytes(r["data"]) for r in published(spark, str(tmp_path / "topic")).collect())
    assert got == [f"W{i}".encode() for i in range(5)]

    # Another subscriber reads every published message once.
    again = unique_messages(subscribe(spark, str(tmp_path / "topic")))
    append_to_folder(again, str(tmp_path / "read"), str(tmp_path / "read-ckpt"))
    assert sorted(bytes(r["data"]) for r in spark.read.parquet(str(tmp_path / "read")).collect()) == got


def test_logging_passes_rows_through(spark):
    # made-up rows for the test
    df = spark.createDataFrame([("a", 1), (None, 2)], "v string, n long")
    assert Counter(tuple(r) for r in logged(df, "v", "value: ").collect()) == Counter(tuple(r) for r in df.collect())
    log_rows(df, "row: ")


def test_logged_values_reach_the_output_of_the_tasks():
    code = (
        "from quill.session import build_session\n"
        "from quill.operators.sinks import log_rows\n"
        "spark = build_session('local[1]')\n"
        "log_rows(spark.range(2), 'row: ')\n"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120, check=True)
    assert 'row: {"id":0}' in done.stderr and 'row: {"id":1}' in done.stderr
