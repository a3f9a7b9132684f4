"""Find and cut benchmark text out of training documents."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.suffix_automaton import SuffixAutomaton
from quill.session import checkpoint_root
from quill.sources.tables import read_table

WINDOW = 10
SHARD_BYTES = 4 << 20  # item text in one automaton, and so in one broadcast
ROWS_AT_ONCE = 500  # documents whose texts a task holds as Python strings
# Everything in ASCII but digits and lower-case letters separates words.
_SEPARATED = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else 32 for c in range(256))


def normalised(body: bytes) -> bytes:
    """``body`` with A-Z in lower case and separators as blanks; every byte keeps its place."""
    return body.lower().translate(_SEPARATED)


def item_automaton(items: list[tuple[str, bytes]], window: int = WINDOW) -> dict:
    """Suffix automaton of the items' words, as plain lists that a broadcast can carry.

    ``owners`` gives the items that a window occurs in, by the window's state.
    ``whole`` gives, per state, the nearest run ending there that is a whole item of
    fewer words than a window (0: none).
    """
    automaton, ends, long = SuffixAutomaton(), {}, []
    for item, body in items:
        words = normalised(body).split()
        automaton.add(words, None)
        if len(words) >= window:
            long.append((item, words))
        elif words:
            ends.setdefault(tuple(words), set()).add(item)
    owners: dict[int, set | frozenset] = {}
    for item, words in long:  # each item's own windows lead to their states
        alone = frozenset([item])
        for _, state, _ in automaton.matches(words, window, least=window):
            names = owners.setdefault(state, alone)
            if item in names:
                continue
            if names.__class__ is set:
                names.add(item)
            else:
                owners[state] = {*names, item}
    whole = [0] * len(automaton)
    short: dict[int, tuple[int, frozenset]] = {}
    for words, names in ends.items():
        state = 0
        for word in words:
            state = automaton.step[state][word]
        short[state] = (len(words), frozenset(names))
    for state in sorted(range(1, len(automaton)), key=automaton.length.__getitem__):
        whole[state] = state if state in short else whole[automaton.link[state]]
    return vars(automaton) | {"owners": owners, "whole": whole, "short": short}


def _hits(words: list[bytes], automaton: SuffixAutomaton, window: int):
    """Covered word ranges, in order and merged, and the items whose windows occur."""
    whole, short, owners, items = automaton.whole, automaton.short, automaton.owners, set()
    spans: list[list[int]] = []
    least = min([window, *(n for n, _ in short.values())])

    def cover(start: int, end: int) -> None:
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append([start, end])

    for i, state, length in automaton.matches(words, window, least):
        if length == window:
            items |= owners[state]
            cover(i - window + 1, i + 1)
        state = whole[state]
        while state:
            n, names = short[state]
            if n <= length:
                items |= names
                cover(i - n + 1, i + 1)
            state = whole[automaton.link[state]]
    return spans, items


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to ``docs``: where benchmark windows occur.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    ``hits`` lists the covered word ranges ([from, to) pairs), ``items`` the sorted
    item_ids whose windows occur. Missing texts have no words; other columns stay.

    Items are dealt into shards of bounded text. Each shard's automaton is broadcast
    and all documents stream through it; one shard holds any usual benchmark.
    """
    return _searched(docs, items, window)


def _searched(docs: DataFrame, items: DataFrame, window: int, cut: bool = False) -> DataFrame:
    """:func:`find_contamination`, with ``cut`` also taking the covered words out of ``text``."""
    added = ["n_words", "hits", "items"]
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    found = docs.withColumns(
        {
            "n_words": F.lit(0).cast("bigint"),
            "hits": F.array().cast("array<array<int>>"),
            "items": F.array().cast("array<string>"),
        }
    )
    names = [c for c in docs.columns if c not in added] + added
    for shard in range(shards):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        rows = mine.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()
        texts = [(str(r[0]), bytes(r[1] or b"")) for r in rows]
        sent = docs.sparkSession.sparkContext.broadcast(item_automaton(texts, window))
        if shard:  # let each automaton go before the next one comes
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
        found = _stream_through(found.select(*names), sent, window, cut and shard == shards - 1)
    return found


def _stream_through(docs: DataFrame, sent, window: int, cut: bool) -> DataFrame:
    """Add the hits of one shard of items to those found so far; ``cut`` them out if these are all.

    Texts are read a few at a time and cut where they are searched, so that a task holds
    little besides the rows of one Arrow batch.
    """
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    text = docs.columns.index("text")
    n = len(docs.columns)

    def scan_some(batch: pa.RecordBatch, automaton: SuffixAutomaton) -> pa.RecordBatch:
        counts, hits, names, texts = [], [], [], []
        before = zip(batch.column(n - 2).to_pylist(), batch.column(n - 1).to_pylist())
        for body, (old_hits, old_names) in zip(batch.column(text).to_pylist(), before):
            words = normalised((body or "").encode()).split()
            spans, items = _hits(words, automaton, window)
            if old_hits:
                spans = _merged(old_hits + spans)
            counts.append(len(words))
            hits.append(spans)
            names.append(sorted(items.union(old_names)))
            if cut:
                texts.append(_without(body, spans))
        columns = batch.columns[: n - 3] + [
            pa.array(counts, pa.int64()),
            pa.array(hits, pa.list_(pa.list_(pa.int32()))),
            pa.array(names, pa.list_(pa.string())),
        ]
        if cut and any(hits):
            columns[text] = pa.array(texts, batch.column(text).type)
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    def scan(batches):
        automaton = SuffixAutomaton()
        vars(automaton).update(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield scan_some(batch.slice(at, ROWS_AT_ONCE), automaton)
                pa.default_memory_pool().release_unused()  # executors share their memory with other stages

    return plain.mapInArrow(scan, plain.schema).toDF(*docs.columns)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _without(text: str | None, hits: list) -> str | None:
    """``text`` without the words of ``hits``; all else stays byte for byte."""
    if not hits:
        return text
    body, kept, at = text.encode(), [], 0
    places = [m.span() for m in re.finditer(rb"[^ ]+", normalised(body))]
    for start, end in hits:
        kept.append(body[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, body[at:]]).decode()


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5
) -> DataFrame:
    """Cut benchmark spans out of the texts; drop documents they cover beyond ``max_share``.

    Text outside the spans stays byte for byte. Returns the columns of ``docs``.
    """
    names = ["text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
    found = _searched(docs.toDF(*names), items, window, cut=True)
    covered = F.aggregate("hits", F.lit(0), lambda n, s: n + s[1] - s[0])
    kept = found.where(covered <= F.lit(max_share) * F.col("n_words"))
    return kept.select(*names).toDF(*docs.columns)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_contamination(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]))
    covered = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
