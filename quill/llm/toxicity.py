"""Toxicity scores from a classifier that does not react to which group a text names.

A logistic model over words and word stems is fitted with a counterfactual penalty:
in every labelled sentence that names a group, the name is swapped for another of
its kind, and a change of the score costs as much as a wrong label. The model so
learns insults rather than the groups they are aimed at.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.samples import about_per_label, id_remainder
from quill.sources.tables import read_table

SAMPLE = 10_000  # labelled texts of each class the model is fitted on, at most
FEATURES = 30_000  # weights the model has, at most
STEMS = (4, 5, 6)  # lengths of the word beginnings that count as features
CACHED_WORDS = 400_000

# Words for groups of people, by kind; a swap stays within its line.
IDENTITY_TERMS = (
    "women men girls boys frauen männer femmes hommes mujeres hombres",
    "muslims christians jews hindus buddhists atheists muslime christen juden musulmans chrétiens juifs "
    "musulmanes cristianos judíos",
    "gay lesbian bisexual transgender straight schwule lesben lesbiennes homosexuels lesbianas homosexuales",
    "black white asian african latino arab schwarze weiße noirs blancs negros blancos",
    "immigrants refugees foreigners natives migranten flüchtlinge migrants réfugiés inmigrantes refugiados",
    "disabled deaf blind autistic behinderte gehörlose handicapés sourds discapacitados sordos",
)

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[.!?\n]+")


def _features(word: str) -> list[str]:
    return [f"{word}$", *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of words and stems; a text's score adds them up over its distinct words."""

    bias: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the toxic label for each text; a missing text is an empty one."""
        known: dict[str, float] = {}
        weight = self.weights.get
        sums = []
        for text in texts:
            words = set(_WORD.findall((text or "").lower()))
            if len(known) > CACHED_WORDS:
                known = {}
            for word in [w for w in words if w not in known]:
                known[word] = sum(weight(f, 0.0) for f in _features(word))
            sums.append(self.bias + sum(map(known.__getitem__, words)))
        return 1.0 / (1.0 + np.exp(-np.clip(sums, -700, 700)))


def fit_toxicity(labelled: DataFrame, terms=IDENTITY_TERMS, penalty: float = 1.0) -> ToxicityModel:
    """Fit on rows (text, toxic), a sample of bounded size.

    The share of each class that a feature occurs in is counted by Spark; only the
    ``FEATURES`` most telling features, and for each text those it has, come to the
    driver.
    """
    groups = [line.split() for line in terms]
    swaps = {t: [o for o in g if o != t] for g in groups for t in g}

    def occurrences(batches):
        for batch in batches:
            names, toxic = [], []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {f for w in set(_WORD.findall(text.lower())) for f in _features(w)}
                names += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(toxic, pa.int32())], names=["f", "toxic"])

    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IS NOT NULL")
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return ToxicityModel()
    positive, negative = sizes[1], sizes.get(0, 0)
    base = positive / (positive + negative)
    seen, hit = F.count(F.lit(1)), F.sum("toxic")
    surprise = (hit - seen * base) / F.sqrt(seen * base * max(1 - base, 1e-3) + 0.5)
    named = sorted({f for t in swaps for f in _features(t)})
    found = (
        labelled.mapInArrow(occurrences, "f string, toxic int")
        .groupBy("f")
        .agg(surprise.alias("z"), seen.alias("n"))
        .where((F.abs("z") > 4) & (F.col("n") >= 3) | F.col("f").isin(named))
        .orderBy(F.abs("z").desc(), "f")
        .limit(FEATURES)
        .collect()
    )
    index = {f: i for i, f in enumerate(sorted({r["f"] for r in found} | set(named)))}

    def cells(batches):
        """(row, feature, times, label): texts as rows >= 0, score changes of swaps as -1."""
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = [index[f] for w in set(_WORD.findall(text.lower())) for f in _features(w) if f in index]
                swapped = []
                for sentence in _SENTENCE.split(text.lower()):
                    words = set(_WORD.findall(sentence))
                    for term in words & swaps.keys():
                        other = swaps[term][len(sentence) % len(swaps[term])]
                        swapped.append(f"{term} {other}")
                rows.append((own, label, sorted(swapped)))
            own, label, swapped = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.list_(pa.int32())), pa.array(label, pa.int32()), pa.array(swapped, pa.list_(pa.string()))],
                names=["own", "toxic", "swapped"],
            )

    rows = labelled.mapInArrow(cells, "own array<int>, toxic int, swapped array<string>").collect()
    pairs = [pair.split() for r in rows for pair in r["swapped"]]
    change = np.zeros((0, 3))
    if pairs:
        kinds, times = np.unique(np.array(pairs), axis=0, return_counts=True)
        change = [
            (i, index[f], sign * np.sqrt(n))
            for i, ((a, b), n) in enumerate(zip(kinds.tolist(), times.tolist()))
            for sign, word in ((1, b), (-1, a))
            for f in _features(word)
        ]
        change = np.array(change, np.float64)
    label = np.array([r["toxic"] for r in rows], np.float64)
    row = np.repeat(np.arange(len(rows)), [len(r["own"]) for r in rows])
    column = np.array([f for r in rows for f in r["own"]], np.int64)
    bias, weights = _logistic(row, column, label, change, len(index), penalty)
    return ToxicityModel(bias, {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-6})


def _logistic(row, column, label, change, features: int, penalty: float):
    """Gradient descent (Adam) on log loss, a small ridge, and the squared score changes."""
    weights, bias = np.zeros(features), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    swap, part, sign = change[:, 0].astype(np.int64), change[:, 1].astype(np.int64), change[:, 2]
    for step in range(1, 401):
        score = bias + np.bincount(row, weights=weights[column], minlength=len(label))
        miss = 1.0 / (1.0 + np.exp(-np.clip(score, -500, 500))) - label
        slope = np.bincount(column, weights=miss[row], minlength=features) + 0.05 * weights
        if len(swap):
            moved = np.bincount(swap, weights=sign * weights[part])
            slope += 2 * penalty * np.bincount(part, weights=sign * moved[swap], minlength=features)
        slope = np.append(slope, miss.sum()) / len(label)
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
        weights -= move[:-1]
        bias -= move[-1]
    return float(bias), weights


def toxicity_of(model: ToxicityModel, text: str = "text") -> Column:
    """Toxicity (0 to 1) of a text column; a missing text counts as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return score(text)


def learned_from(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` texts of each class that ``labels`` (doc_id, toxic) marks."""
    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = about_per_label(marked, "toxic", sample)
    # The sample bounds this side, so it may be sent to the documents.
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw a fifth of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    model = learned_from(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return docs.select("doc_id", toxicity_of(model).alias("toxicity")).select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
