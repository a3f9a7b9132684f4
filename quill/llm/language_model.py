"""Score texts with a word-pair model whose estimates are mixed by deleted interpolation.

Counts are taken over the whole training corpus: each block of documents asks the
owners of its words and word pairs for their totals. The probability of a word
mixes its share after the word before it, its share of all words, and a uniform
one. The mixture weights depend on how often the word before was seen, and are
learned by expectation-maximisation on held-out counts: each training occurrence is
judged by the counts of all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import blocks as B
from quill.session import checkpoint_root
from quill.sources.tables import read_table

_END = xxhash.xxh3_64_intdigest(b"\n")  # no word holds a line break
_PAIR = np.uint64(0x9E3779B97F4A7C15)
BUCKETS = 64  # contexts by the power of two of their count
STEPS = 4  # histogram bins per factor of two


class _Tokens:
    """A block's words and word pairs as distinct keys, each document closed by an end."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = B.ordered(docs)
        words = [(body or b"").lower().split() for body in self.docs.column("body").to_pylist()]
        self.sizes = np.array([len(w) + 1 for w in words])
        self.ends = np.cumsum(self.sizes)
        word = np.empty(self.ends[-1], np.uint64)
        for own, end in zip(words, self.ends.tolist()):
            word[end - 1 - len(own) : end - 1] = np.fromiter(
                map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own)
            )
        word[self.ends - 1] = _END
        self.before = np.arange(len(word)) - 1  # the first word follows an end
        self.before[self.ends - self.sizes] = self.ends - 1
        pair = B.mixed(word[self.before] * _PAIR + word)
        self.train = self.docs.column("train").to_numpy()
        both = np.concatenate([word, pair])
        self.keys, self.back = np.unique(both, return_inverse=True)
        seen = np.tile(np.repeat(self.train, self.sizes), 2)
        self.counts = np.bincount(self.back, weights=seen, minlength=len(self.keys))


def _counted_tokens(docs: DataFrame, train: Column) -> tuple[DataFrame, list[str]]:
    """Per document, its tokens' corpus counts (packed), written to the checkpoint folder."""
    blocks = B.block_count(docs)
    blocked = B.in_blocks(docs, blocks, train=train)
    added = "train boolean, n_tokens bigint, n_known bigint, base double, kinds double, counts binary"
    rest, schema = B.outer_schema(docs, added)

    def ask(docs: pa.Table) -> pa.Table:
        one = _Tokens(docs)
        rows, _ = B.pack_keys(one.keys, one.counts, blocks)
        block = docs.column("block")[0].as_py()
        return B.packed_table([p for p, _ in rows], [block] * len(rows), [d for _, d in rows])

    def attach(docs: pa.Table, answers: pa.Table) -> pa.Table:
        one = _Tokens(docs)
        _, order = B.pack_keys(one.keys, one.counts, blocks)
        totals = B.answers_in_order(answers, order)[one.back]
        word, pair = np.split(totals, 2)
        start = one.ends - one.sizes
        sums = lambda x: np.add.reduceat(x, start)
        packer = zstandard.ZstdCompressor(1)
        counts = [
            packer.compress(B.apart(np.concatenate([word[a:b], pair[a:b]]), 8))
            for a, b in zip(start.tolist(), one.ends.tolist())
        ]
        return pa.table(
            B.kept_columns(one.docs)
            | {
                "train": pa.array(one.train),
                "n_tokens": pa.array(one.sizes, pa.int64()),
                "n_known": pa.array(sums((word > 0).astype(np.int64))),
                "base": pa.array(sums(np.log10(word + 1.0))),
                # Summed over training tokens, 1 / count gives each distinct word 1.
                "kinds": pa.array(np.where(one.train, sums(1.0 / np.maximum(word, 1)), 0.0)),
                "counts": pa.array(counts, pa.binary()),
            }
        )

    counted = B.corpus_counts(blocked, ask)
    both = blocked.groupBy("block").cogroup(counted.groupBy("block"))
    checkpoint_root(docs.sparkSession)
    return both.applyInArrow(attach, schema).checkpoint(), rest


def _unpacked(n_tokens: int, data: bytes):
    """(word, pair, context) counts of one document's tokens."""
    word, pair = B.together(zstandard.ZstdDecompressor().decompress(data), 8).reshape(2, -1)
    return word.astype(np.float64), pair.astype(np.float64), np.roll(word, 1).astype(np.float64)


def _level(context: np.ndarray) -> np.ndarray:
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _mixture_weights(counted: DataFrame, tokens: int, kinds: int) -> np.ndarray:
    """Weights of (pair, word, uniform) per context level, by expectation-maximisation.

    Only the ratios of the three estimates matter, so the training occurrences are
    first summed into a histogram of those, whose size does not depend on the corpus.
    """
    uniform = 1.0 / (kinds + 1)

    def bins(ratio: np.ndarray) -> np.ndarray:
        safe = np.log2(np.where(ratio > 0, ratio, 1.0))
        return np.where(ratio > 0, np.rint(safe * STEPS).astype(np.int64), -1000)

    def histogram(batches):
        for batch in batches:
            cells = [np.zeros(0, np.int64)]
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                word, pair, context = _unpacked(n, data)
                alone = np.maximum(context - 1, 0)
                by_pair = (pair - 1) / np.maximum(alone, 1) / uniform
                by_word = (word - 1) / max(tokens - 1, 1) / uniform
                cells.append((_level(alone) << 24) + (bins(by_pair) + 2000 << 12) + bins(by_word) + 2000)
            cell, n = np.unique(np.concatenate(cells), return_counts=True)
            parts = [cell >> 24, (cell >> 12 & 4095) - 2000, (cell & 4095) - 2000, n]
            yield pa.RecordBatch.from_arrays([*map(pa.array, parts)], names=["b", "p", "w", "n"])

    schema = "b bigint, p bigint, w bigint, n bigint"
    known = counted.where("train").select("n_tokens", "counts").mapInArrow(histogram, schema)
    cells = np.array(known.groupBy("b", "p", "w").sum("n").collect(), np.float64).reshape(-1, 4)
    weights = np.full((BUCKETS, 3), [0.3, 0.6, 0.1])
    ratio = lambda x: np.where(x == -1000, 0.0, 2.0 ** (x / STEPS))
    parts = np.stack([ratio(cells[:, 1]), ratio(cells[:, 2]), np.ones(len(cells))], 1)
    level = cells[:, 0].astype(np.int64)
    for _ in range(60):
        share = parts * weights[level]
        share *= (cells[:, 3] / share.sum(1))[:, None]
        total = np.full((BUCKETS, 3), [0.3, 0.6, 0.1])  # one made-up count keeps every weight positive
        np.add.at(total, level, share)
        weights = total / total.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Add language-model scores to ``docs``, learned from the rows where ``train`` holds.

    Words are runs of anything but ASCII white space, A-Z in lower case; each text
    ends with one end token, also an empty or missing one. Adds ``train``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 of the add-one word model) and ``score`` (log10 of the
    mixed model). ``text`` is left out, other columns stay.
    """
    counted, rest = _counted_tokens(docs, train)
    row = counted.where("train").agg(F.sum("n_tokens"), F.sum("kinds")).first()
    tokens, kinds = row[0] or 0, round(row[1] or 0)
    weights = _mixture_weights(counted, tokens, kinds)
    added = ["train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    @F.arrow_udf("double")
    def mixed_score(n_tokens: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for n, data in zip(n_tokens.to_pylist(), counts.to_pylist()):
            word, pair, context = _unpacked(n, data)
            share = weights[_level(context)]
            p = share[:, 0] * pair / np.maximum(context, 1) + share[:, 1] * word / max(tokens, 1)
            out.append(float(np.log10(p + share[:, 2] / (kinds + 1)).sum()))
        return pa.array(out, pa.float64())

    scored = counted.withColumns(
        {
            "train_tokens": F.lit(tokens).cast("bigint"),
            "base_score": F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1))),
            "score": mixed_score("n_tokens", "counts"),
        }
    )
    return B.named(scored, rest, added)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in seven, by checksum of its id, is held out of training."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    scored = score_texts(docs, F.crc32(name.cast("binary")) % 7 != 2)
    return scored.select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
