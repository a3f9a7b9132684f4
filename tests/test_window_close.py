"""Windows emitted once when they close, on a hand-built message timeline."""

from __future__ import annotations

import datetime as dt

from quill.sources.tables import MESSAGE_SCHEMA
from quill.streaming import jobs as J
from quill.streaming.sources import message_stream

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Made-up messages: (micro-batch, seconds after the epoch, text).
TIMELINE = [
    (0, 0, "a b a"),
    (0, 14.999, "a"),
    (1, 15, "b"),
    (2, 31, "c"),
    (3, 32, "c"),
    (4, 2, "late"),
    (4, 30.5, "c"),
    (5, 1000, ""),
]


def test_closed_windows_drop_late_rows(spark, tmp_path):
    src = tmp_path / "in"
    for batch in sorted({b for b, _, _ in TIMELINE}):
        rows = [
            (f"m{i}", "t", EPOCH + dt.timedelta(seconds=s), EPOCH + dt.timedelta(seconds=s), bytearray(text.encode()))
            for i, (b, s, text) in enumerate(TIMELINE)
            if b == batch
        ]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(src / f"part-{batch:03d}"))
    stream = message_stream(spark, str(src) + "/*", max_files_per_trigger=1)
    out = tmp_path / "out"
    for _ in range(2):  # a restart emits nothing again
        J.closed_window_counts(stream, str(out), str(tmp_path / "ckpt"), "0 seconds")
    got = sorted(
        (int((r["window_start"] - EPOCH.replace(tzinfo=None)).total_seconds()), r["word"], r["n"])
        for r in J.closed_window_counts_result(spark, str(out)).collect()
    )
    assert got == [(0, "a", 3), (0, "b", 1), (15, "b", 1), (30, "c", 3)]
    assert [(r["reason"], bytes(r["data"])) for r in spark.read.parquet(str(out / "set_aside")).collect()] == [("late", b"late")]
