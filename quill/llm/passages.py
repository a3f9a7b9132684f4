"""Remove passages that an earlier document already has, by words and by bytes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.repeats import Windows, without_repeats
from quill.llm.suffix_array import common_prefixes, suffix_array
from quill.llm.suffix_automaton import SuffixAutomaton
from quill.sources.tables import read_table

WORD_WINDOW = 13
BYTE_WINDOW = 100


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(words: list[bytes], start: int | None, end: int | None) -> bytes:
    return b" ".join(words[start:end] if end is not None else filter(None, words))


def word_windows(size: int = WORD_WINDOW) -> Windows:
    """Runs of ``size`` words that a document with a smaller id has.

    Each shard of reference runs becomes a suffix automaton; the runs filed there
    stream through it, and matching statistics show where ``size`` words match.
    """

    def later(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
        automaton, runs = SuffixAutomaton(), {}
        for text, doc in zip(texts, ids.tolist()):
            if text not in runs:  # equal runs come in the order of ids: the first counts
                runs[text] = text.split(b" ")
                automaton.add(runs[text], doc)
        automaton.spread_marks()
        marks = automaton.marks
        first = {  # the smallest id that has each window of a run
            text: np.array([marks[state] for _, state, _ in automaton.matches(words, size, least=size)], np.int64)
            for text, words in runs.items()
        }
        return np.concatenate([first[text] < doc for text, doc in zip(texts, ids.tolist())])

    return Windows(
        size=size,
        gram=max(1, size * 5 // 13),
        units=bytes.split,
        hashes=_word_hashes,
        text=_joined,
        later=later,
        same_document=False,
    )


_BYTE_VALUES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)


def byte_windows(size: int = BYTE_WINDOW) -> Windows:
    """Strings of ``size`` bytes that start earlier in the corpus.

    Each shard of runs becomes a suffix array; neighbours that share ``size`` bytes
    are equal strings, of which the earliest stays.
    """

    def later(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
        joined = np.frombuffer(b"".join(texts), np.uint8)
        order = suffix_array(joined)
        shared = common_prefixes(joined, order)
        end = np.cumsum([len(text) for text in texts])
        left = np.repeat(end, [len(text) for text in texts]) - np.arange(len(joined))
        whole = left >= size  # other suffixes run into the next text
        new = np.flatnonzero(np.concatenate([[True], shared[order[1:]] < size]))
        first = np.minimum.reduceat(np.where(whole[order], order, len(joined)), new)
        later = np.zeros(len(joined), bool)
        later[order] = order > np.repeat(first, np.diff(np.append(new, len(joined))))
        return later[whole]

    return Windows(
        size=size,
        gram=max(1, size * 32 // 100),
        units=memoryview,
        hashes=lambda body: _BYTE_VALUES[np.frombuffer(body, np.uint8)],
        text=lambda body, start, end: b"".join(body) if end is None else bytes(body[start:end]),
        later=later,
        same_document=True,
    )


def remove_repeated_words(docs: DataFrame, size: int = WORD_WINDOW, **options) -> DataFrame:
    """Cut every word covered by ``size`` words that also start in an earlier document.

    ``docs`` has ``doc_id`` and ``text``; other columns stay. ``text`` comes back as
    the kept words (runs of anything but ASCII white space) joined by one space, as
    bytes, with ``n_units`` words before, ``n_removed`` and ``n_spans``. Documents
    are ordered by doc_id, a missing one last; rows that share a doc_id never remove
    words from each other. A missing text stays missing and counts as empty.
    """
    return without_repeats(docs, word_windows(size), **options)


def remove_repeated_bytes(docs: DataFrame, size: int = BYTE_WINDOW, **options) -> DataFrame:
    """Cut every byte covered by a string of ``size`` bytes that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start; rows
    that share a doc_id (or lack one) count as parts of one document. Output as in
    :func:`remove_repeated_words`, counted in UTF-8 bytes.
    """
    return without_repeats(docs, byte_windows(size), **options)


def cut_repeated_text(docs: DataFrame, size: int = BYTE_WINDOW) -> DataFrame:
    """``docs`` with the strings cut out that :func:`remove_repeated_bytes` finds.

    ``text`` stays a string: characters that a cut leaves half of go with it. Texts
    without a repeated string stay as they are.
    """
    names = ["doc_id" if c == "doc_id" else "text" if c == "text" else f"x{i}" for i, c in enumerate(docs.columns)]
    cut = remove_repeated_bytes(docs.toDF(*names), size)
    text = F.col("text").cast("string")
    whole = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(text))
    return cut.select(*names).toDF(*docs.columns)


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed and the digest of what is left."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return remove_repeated_words(docs).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"),
        "n_spans",
    )


def repeated_byte_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs and the digest of what is left."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return remove_repeated_bytes(docs).select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"),
    )
