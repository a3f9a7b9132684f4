"""Word metrics of running streams, added up over all their micro-batches.

Each micro-batch reports what it observed once it is done. The listener adds these reports up as
they come, so totals stay right however long a query runs, and take no memory per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from quill.functions.text import UNICODE_WORD, count_short, is_blank, tokens, total_length

METRICS = "word_metrics"


@dataclass(frozen=True)
class WordTotals:
    """Counters and length summary of the words seen so far."""

    words: int = 0
    word_lengths: int = 0
    empty_lines: int = 0
    short_words: int = 0
    shortest: int | None = None
    longest: int | None = None

    @property
    def long_words(self) -> int:
        return self.words - self.short_words

    @property
    def mean_length(self) -> float | None:
        return self.word_lengths / self.words if self.words else None

    def plus(self, row) -> WordTotals:
        """The totals with one micro-batch's report added."""
        counters = {c: getattr(self, c) + row[c] for c in ("words", "word_lengths", "empty_lines", "short_words")}
        ends = {}
        for name, choose in (("shortest", min), ("longest", max)):
            known = [n for n in (getattr(self, name), row[name]) if n is not None]
            ends[name] = choose(known) if known else None
        return WordTotals(**counters, **ends)


def with_word_metrics(stream: DataFrame, text: str = "text", pattern: str = UNICODE_WORD, max_short: int = 3) -> DataFrame:
    """``stream`` unchanged, with the metrics of its ``text`` observed in every micro-batch."""
    words = tokens(text, pattern)
    lengths = F.transform(words, lambda w: F.length(w).cast("bigint"))
    counters = {
        "words": F.greatest(F.size(words), F.lit(0)),
        "word_lengths": total_length(words),
        "empty_lines": is_blank(text).cast("int"),
        "short_words": count_short(words, max_short),
    }
    return stream.observe(
        METRICS,
        *[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in counters.items()],
        F.min(F.array_min(lengths)).alias("shortest"),
        F.max(F.array_max(lengths)).alias("longest"),
    )


class WordMetricsListener(StreamingQueryListener):
    """Keeps the totals of every query that observes word metrics.

    Add it with ``spark.streams.addListener``. Totals belong to a query's id, which its
    checkpoint keeps, and cover the micro-batches done since the listener was added.
    """

    def __init__(self) -> None:
        self._totals: dict[str, tuple[int, WordTotals]] = {}
        self._lock = Lock()

    def totals(self, query_id: str) -> WordTotals:
        """The totals of a query (its ``id``) so far."""
        with self._lock:
            return self._totals.get(str(query_id), (-1, WordTotals()))[1]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        row = progress.observedMetrics.get(METRICS)
        if row is None:
            return
        with self._lock:
            last, totals = self._totals.get(str(progress.id), (-1, WordTotals()))
            if progress.batchId > last:  # an idle query repeats its last report
                self._totals[str(progress.id)] = (progress.batchId, totals.plus(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
