"""Language identification in two steps: the family first, then the language in it.

Languages of one family share most of their letter sequences, so a classifier over
all languages spends its weights on telling families apart. Here linear support
vector machines vote on the family, and others, each fitted on two languages of that
family alone, vote on the language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.samples import about_per_label, id_remainder
from quill.sources.tables import read_table

SAMPLE = 1500  # texts of each language the model is fitted on, about
ALL_SAMPLES = 30_000  # texts of all languages together, about: 250 MB as vectors
SIZE = 2048  # hashed letter triples
UNKNOWN = "und"

# ISO 639-1 codes by language family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indo-aryan": "hi ur bn pa mr gu ne si",
    "turkic": "tr az kk ky uz tk tt",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "malayic": "id ms",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letter_triples(text: str) -> np.ndarray:
    """Shares of the hashed byte triples inside and around words, as a unit vector."""
    body = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())
    b = np.frombuffer(b" " + body + b" ", np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(SIZE, np.float32)
    triple = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(triple >> np.uint32(21), minlength=SIZE))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss)."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign = np.where(positive, 1, -1).astype(x.dtype)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    balance = (2 * cost * balance * sign).astype(x.dtype)
    weights = np.zeros(x.shape[1], x.dtype)
    ahead, speed = weights, 0
    step = np.float32(1 / (4 * cost + 1))
    for _ in range(300):  # accelerated gradient descent
        short = np.maximum(0, 1 - sign * (x @ ahead))
        slope = ahead - x.T @ (balance * short)
        new = ahead - step * slope
        speed += 1
        ahead = new + np.float32((speed - 1) / (speed + 2)) * (new - weights)
        weights = new
    return weights


@dataclass
class Votes:
    """One-versus-one machines over a few classes."""

    classes: list[str]
    machines: np.ndarray  # a column per pair

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray) -> Votes:
        classes = sorted(set(label.tolist()))
        machines = [np.zeros((SIZE + 1, 0))]
        for a, b in combinations(classes, 2):
            some = (label == a) | (label == b)
            machines.append(fit_svm(x[some], label[some] == a)[:, None])
        return cls(classes, np.hstack(machines).astype(np.float32))

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, then the largest margins, and how sure its votes are."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-4 * (x @ self.machines[:-1] + self.machines[-1])))
        votes = dict.fromkeys(self.classes, 0.0)
        least = dict.fromkeys(self.classes, 1.0)
        for (a, b), p in zip(combinations(self.classes, 2), sure.tolist()):
            for one, q in ((a, p), (b, 1 - p)):
                votes[one] += (q > 0.5) + q / len(self.classes) ** 2
                least[one] = min(least[one], q)
        best = max(self.classes, key=votes.__getitem__)
        return best, least[best]


@dataclass
class LanguageModel:
    """Votes on the family, then on the language within each family."""

    family: Votes
    within: dict[str, Votes]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` with 0 for texts without a letter."""
        if not text or not self.within or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = letter_triples(text)
        family, sure = self.family.choose(x)
        language, also = self.within[family].choose(x)
        return language, sure * also


def fit_languages(rows: DataFrame, sample: int = SAMPLE, total: int = ALL_SAMPLES) -> LanguageModel:
    """Fit on about ``sample`` texts of each language in ``rows`` (doc_id, text, lang), ``total`` at most."""

    def vectors(batches):
        for batch in batches:
            x = [letter_triples(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch.column(1)], names=["x", "lang"])

    known = rows.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    some = about_per_label(known, "lang", sample, total).select("text", "lang")
    found = some.mapInArrow(vectors, "x binary, lang string").collect()
    if not found:
        return LanguageModel(Votes([], np.zeros((SIZE + 1, 0))), {})
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in found])
    lang = np.array([r["lang"] for r in found])
    family = np.array([_FAMILY_OF.get(code, code) for code in lang.tolist()])
    within = {f: Votes.fit(x[family == f], lang[family == f]) for f in set(family.tolist())}
    return LanguageModel(Votes.fit(x, family), within)


def language_of(model: LanguageModel, text: str = "text") -> Column:
    """Language of a text column: a struct of ``code`` and ``score``."""

    @F.arrow_udf("code string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        code, score = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(code, pa.string()), pa.array(score, pa.float64())], ["code", "score"])

    return predict(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a model that never saw a fifth of the documents."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out: Column = id_remainder("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", language_of(model).alias("language")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.code").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
