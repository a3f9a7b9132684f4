"""Totals of a running stream equal those of its whole input."""

from __future__ import annotations

import time

from quill.streaming.metrics import WordMetricsListener, with_word_metrics


def test_totals_over_many_micro_batches(spark, tmp_path):
    lines = [f"word{n} it's é {'x' * (n % 7)}" if n % 5 else " \t" for n in range(120)]
    for n, line in enumerate(lines):
        (tmp_path / f"{n}.txt").write_text(line + "\n")
    listener = WordMetricsListener()
    spark.streams.addListener(listener)
    try:
        stream = spark.readStream.option("maxFilesPerTrigger", 1).text(str(tmp_path)).withColumnRenamed("value", "text")
        writer = with_word_metrics(stream).writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint"))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        words = [w for line in lines for w in line.split()]
        for _ in range(100):  # reports come a moment after the query has ended
            totals = listener.totals(query.id)
            if totals.words == len(words):
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert totals.words == len(words) and totals.word_lengths == sum(map(len, words))
    assert totals.empty_lines == 24 and totals.short_words == sum(len(w) <= 3 for w in words)
    assert (totals.shortest, totals.longest) == (1, 7) and totals.long_words + totals.short_words == totals.words
    assert listener.totals("another query").words == 0
