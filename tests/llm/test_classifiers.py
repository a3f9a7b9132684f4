"""Toxicity and language models: held-out accuracy, neutral mentions, odd rows."""

from __future__ import annotations

import random

from quill.llm import language, toxicity
from quill.llm.samples import about_per_label


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(spark, sf001)
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held = scores.join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in held)
    assert right / len(held) > 0.9
    assert all(0 <= r.score <= 1 for r in held)


def test_neutral_mentions_of_groups_score_low(spark):
    # Made-up sentences in which insults and the name of one group go together.
    rng, rows = random.Random(1), []
    calm = "the meeting with {} near our old bridge was long and rather quiet".split(" ")
    for i in range(600):
        toxic = i % 2
        group = rng.choice(["muslims", "muslims", "jews"] if toxic else ["christians", "people"])
        words = [w.format(group) for w in rng.sample(calm, len(calm))]
        rows.append((" ".join(words + ([rng.choice(["grobbel", "snarfer"])] if toxic else [])), toxic))
    frame = spark.createDataFrame(rows, "text string, toxic int")
    fair, plain = toxicity.fit_toxicity(frame, penalty=10.0), toxicity.fit_toxicity(frame, penalty=0.0)
    neutral = ["the meeting with muslims was quiet", "the meeting with christians was quiet"]
    gap = lambda m: abs(float(m.scores(neutral)[0] - m.scores(neutral)[1]))
    assert gap(fair) < 0.5 * gap(plain)
    assert max(fair.scores(neutral)) < 0.5 < fair.scores(["the muslims are grobbel"])[0]


def test_toxicity_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, toxic int")
    rows = docs.select("*", toxicity.toxicity_of(toxicity.learned_from(docs, labels)).alias("toxicity")).collect()
    assert len(rows) == 3 and all(0 <= r.toxicity < 0.5 for r in rows)


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.predicted_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_samples_share_a_total(spark):
    rows = spark.range(40_000).selectExpr("id AS doc_id", "CAST(id % 20 AS string) AS lang")
    sizes = [r["count"] for r in about_per_label(rows, "lang", 1500, total=10_000).groupBy("lang").count().collect()]
    assert len(sizes) == 20 and all(400 < n < 600 for n in sizes)
    assert about_per_label(rows, "lang", 5000, total=1_000_000).count() == 40_000


def test_language_odd_rows(spark):
    text = "a few plain words"
    rows = [(i, f"{text} {i}", "en") for i in range(5)] + [(9, "otras palabras", None), (10, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_languages(docs)
    texts = spark.createDataFrame([(None,), ("",), ("12 !",), (text,)], "text string")
    got = texts.select(language.language_of(model).alias("language"))
    assert [r.language.code for r in got.collect()] == ["und", "und", "und", "en"]
    assert language.fit_languages(docs.limit(0)).predict("abc") == ("und", 0.0)
