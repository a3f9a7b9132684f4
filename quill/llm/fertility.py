"""Quality rules from how a public tokenizer splits a text.

A tokenizer knows the languages it was built for: ordinary prose takes few tokens,
hardly ever falls back to single bytes, and spreads over many different tokens.
Encoded data, broken characters and filler do not. What is usual differs between
scripts, so each script has its own bands.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.repeats import gram_hashes
from quill.sources.tables import read_table

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
CACHED_WORDS = 700_000  # about 350 bytes each
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Limits of characters per token, share of byte tokens, and token entropy.

    Entropy is that of the text's own tokens, as a share of the most that so many
    tokens could have.
    """

    chars_per_token: tuple[float, float]
    most_bytes: float
    least_entropy: float


# Ranges of code points by script; a text belongs to the one most of its letters are in.
SCRIPTS = (
    (0x41, 0x24F, "latin"),
    (0x370, 0x3FF, "greek"),
    (0x400, 0x52F, "cyrillic"),
    (0x530, 0x58F, "armenian"),
    (0x590, 0x5FF, "hebrew"),
    (0x600, 0x6FF, "arabic"),
    (0x900, 0x97F, "devanagari"),
    (0x980, 0x9FF, "bengali"),
    (0xA00, 0xA7F, "gurmukhi"),
    (0xA80, 0xAFF, "gujarati"),
    (0xB80, 0xBFF, "tamil"),
    (0xC00, 0xC7F, "telugu"),
    (0xC80, 0xCFF, "kannada"),
    (0xD00, 0xD7F, "malayalam"),
    (0xE00, 0xE7F, "thai"),
    (0x1000, 0x109F, "burmese"),
    (0x10A0, 0x10FF, "georgian"),
    (0x1200, 0x139F, "ethiopic"),
    (0x1780, 0x17FF, "khmer"),
    (0x3040, 0x30FF, "kana"),
    (0x4E00, 0x9FFF, "han"),
    (0xAC00, 0xD7AF, "hangul"),
    (0xE000, 0xF8FF, "broken"),  # private use
    (0xFFFD, 0xFFFF, "broken"),  # what decoders put for bytes they can't read
    (0xF0000, 0x10FFFF, "broken"),  # private use
)
BANDS = {
    "latin": Band((1.2, 12.0), 0.15, 0.42),
    "greek": Band((0.7, 8.0), 0.3, 0.4),
    "cyrillic": Band((1.0, 10.0), 0.2, 0.42),
    "arabic": Band((0.6, 8.0), 0.4, 0.35),
    "kana": Band((0.3, 4.0), 0.8, 0.35),
    "han": Band((0.25, 4.0), 0.9, 0.35),
    "hangul": Band((0.25, 4.0), 0.95, 0.3),
    # Mostly single letters to the tokenizer, so that entropy falls with a text's length.
    "armenian": Band((0.5, 8.0), 0.45, 0.25),
    "hebrew": Band((0.5, 8.0), 0.2, 0.25),
    "devanagari": Band((0.5, 8.0), 0.3, 0.25),
    "bengali": Band((0.5, 8.0), 0.35, 0.25),
    "tamil": Band((0.5, 8.0), 0.35, 0.25),
    "telugu": Band((0.35, 8.0), 0.75, 0.25),
    "kannada": Band((0.35, 8.0), 0.75, 0.25),
    "malayalam": Band((0.27, 4.0), 0.95, 0.2),
    "burmese": Band((0.4, 8.0), 0.75, 0.25),
    "thai": Band((0.5, 8.0), 0.3, 0.25),
    "georgian": Band((0.5, 8.0), 0.2, 0.25),
    "khmer": Band((0.45, 8.0), 0.6, 0.25),
    # Mostly bytes to the tokenizer.
    "gurmukhi": Band((0.27, 4.0), 0.95, 0.2),
    "gujarati": Band((0.27, 4.0), 0.95, 0.2),
    "ethiopic": Band((0.27, 4.0), 0.92, 0.2),
    # No prose consists of broken characters: what Latin prose must meet, they can't.
    "broken": Band((1.2, 12.0), 0.15, 0.42),
    # Sums or emoji vary; dumps of numbers are a dozen tokens over and over.
    "signs": Band((0.25, 8.0), 0.75, 0.5),
    # Letters of rare scripts, which the tokenizer knows as bytes only: entropy decides.
    "other": Band((0.2, 12.0), 1.0, 0.25),
}
_RANGE_OF = np.zeros(0x110000, np.uint8)  # by code point: 1 and up for the ranges of SCRIPTS
for _number, (_first, _last, _) in enumerate(SCRIPTS, 1):
    _RANGE_OF[_first : _last + 1] = _number

RULES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, chars_per_token double, byte_share double, entropy double"
)


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that the text has twice or more."""
    grams = gram_hashes(hashes, window)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return 0
    start = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(np.minimum(np.diff(start, append=len(hashes) + window), window).sum())


def main_script(text: str) -> str:
    """The script that most characters of ``text`` belong to.

    Without any of a known script it is "other" if letters prevail, else "signs".
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    within = np.bincount(_RANGE_OF[points], minlength=len(SCRIPTS) + 1)[1:]
    if within.any():
        return SCRIPTS[int(within.argmax())][2]
    return "other" if 2 * sum(unicodedata.category(c)[0] in "LM" for c in text) > len(text) else "signs"


class _Measures:
    """The figures of one text after another; words are looked up once per task."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.known: dict[bytes, tuple[int, bytes]] = {}

    def _words(self, words: list[bytes]) -> list[tuple[int, bytes]]:
        new = [w for w in set(words) if w not in self.known]
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            ids = self.pieces.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            for word, code in zip(new, ids):
                self.known[word] = xxhash.xxh3_64_intdigest(word), array("H", code).tobytes()
        return [self.known[w] for w in words]

    def __call__(self, body: bytes) -> tuple:
        words = body.split()
        lines = [line for line in body.split(b"\n") if line.strip()]
        symbols = len(body) - len(body.translate(None, _SYMBOLS))
        if not words:
            return 0, 0, symbols, 0, 0, "other", 0.0, 0.0, 0.0
        hashes, codes = zip(*self._words(words))
        text = b"".join(words).decode("utf-8", "replace")
        ids = np.frombuffer(b"".join(codes), np.uint16)
        ranked = np.sort(ids)
        times = np.diff(np.flatnonzero(np.concatenate([[1], np.diff(ranked), [1]])))
        share = times / max(len(ids), 1)
        most = np.log2(max(2, min(len(ids), len(self.is_byte))))
        return (
            len(words),
            len(text),
            symbols,
            len(lines) - len(set(lines)),
            repeated_words(np.array(hashes, np.uint64)),
            main_script(text),
            len(text) / max(len(ids), 1),
            float(self.is_byte[ids].mean()) if len(ids) else 0.0,
            float(-(share * np.log2(share)).sum() / most),
        )


def measures_of(text: str = "text", tokenizer: str | None = None) -> Column:
    """Measures of a text column: a struct with the fields of :data:`RULES`.

    Words are runs of anything but ASCII white space; a missing text has none.
    ``tokenizer`` is a sentencepiece model with byte fallback (default:
    piece_bpe_32k.model in the folder named by TOKENIZER_DIR).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = [part.split()[0] for part in RULES.split(", ")]

    @F.arrow_udf(RULES)
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = _Measures(path)
        for bodies in batches:
            columns = zip(*[measure(body or b"") for body in bodies.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return measures(F.col(text).cast("binary"))


def within_bands(measures: str = "measures", bands: dict[str, Band] = BANDS) -> Column:
    """True where a text's tokenizer figures lie inside the bands of its script."""
    value = lambda name: F.col(f"{measures}.{name}")
    kept = F.lit(False)
    for script, band in bands.items():
        inside = (
            value("chars_per_token").between(*band.chars_per_token)
            & (value("byte_share") <= band.most_bytes)
            & (value("entropy") >= band.least_entropy)
        )
        kept = F.when(value("script") == script, inside).otherwise(kept)
    return kept


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's basic figures, whether they fail it, and whether it is kept."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"]).select("doc_id", measures_of().alias("measures"))
    basic = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return docs.select("doc_id", *[F.col(f"measures.{c}") for c in basic], "measures").select(
        "doc_id",
        *basic,
        failed.alias("base_failed"),
        (~failed & within_bands()).alias("kept"),
        *[F.col(f"measures.{c}") for c in ("script", "chars_per_token", "byte_share", "entropy")],
    )
