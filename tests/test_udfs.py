"""User-code operators give the same results as the built-in ones."""

from __future__ import annotations

import re
import resource

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.operators import records as R
from quill.operators import udfs as U
from quill.operators import words as W
from quill.plans.text_lines import text_lines


def _ascii_words(rec):
    for w in re.findall(r"[A-Za-z']+", rec["line"]):
        yield {"word": w}


def _count(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"word": [pdf["word"].iloc[0]], "n": [len(pdf)]})


def test_flat_map_and_reduce_equal_builtin_counts(spark, sf001):
    lines = text_lines(spark, sf001, ["line"])
    words = U.flat_map_rows(lines, _ascii_words, "word string")
    counts = U.reduce_groups(words, ["word"], _count, "word string, n long")
    builtin = W.ascii_word_counts(lines)
    assert counts.exceptAll(builtin).count() == 0 and builtin.exceptAll(counts).count() == 0


def _split(rec):
    line = rec["line"]
    yield "chars", len(line)
    for w in re.findall(r"[A-Za-z']+", line):
        yield ("short" if len(w) <= 3 else "words"), w


def test_flat_map_tagged_outputs(spark, sf001):
    lines = text_lines(spark, sf001, ["line"])
    outs = U.flat_map_tagged(lines, _split, {"chars": T.LongType(), "short": T.StringType(), "words": T.StringType()})
    assert outs["chars"].agg(F.sum("value")).first()[0] == lines.agg(F.sum(F.length("line"))).first()[0]
    tokens = W.explode_tokens(lines, "line", r"[A-Za-z']+", position=None)
    assert outs["short"].count() == tokens.where(F.length("word") <= 3).count()
    assert outs["words"].count() == tokens.where(F.length("word") > 3).count()


def test_key_by(spark):
    # made-up rows for the test
    df = spark.createDataFrame([("a", 1), (None, 2)], "name string, n long")
    keyed = R.key_by(df, "name").collect()
    assert [r["key"] for r in keyed] == ["a", None] and keyed[0]["value"]["n"] == 1
    assert R.key_by(df, "missing").first()["key"] is None


def test_flat_map_keeps_large_integers_and_nulls(spark):
    big = 9007199254740993  # no double holds it
    df = spark.createDataFrame([(big,), (None,)], "n bigint")
    assert {r.n for r in U.flat_map_rows(df, lambda r: [r], "n bigint").collect()} == {big, None}
    tagged = U.flat_map_tagged(df, lambda r: [("n", r["n"])], {"n": T.LongType()})
    assert {r.value for r in tagged["n"].collect()} == {big, None}


def test_fold_groups_gets_each_key_in_order(spark):
    def gaps(rows):
        before = None
        for row in rows:
            yield {"k": row["k"], "gap": None if before is None else row["n"] - before}
            before = row["n"]

    # made-up rows: squares, dealt to the keys 0, 1 and NULL
    df = spark.range(30_000).select(F.expr("CASE id % 3 WHEN 2 THEN NULL ELSE id % 3 END").alias("k"), F.expr("id * id").alias("n"))
    got = U.fold_groups(df.orderBy(F.rand(1)), ["k"], ["n"], gaps, "k long, gap long")
    for key in (0, 1, None):
        numbers = [n * n for n in range(2 if key is None else key, 30_000, 3)]
        want = [None] + [b - a for a, b in zip(numbers, numbers[1:])]
        assert [r.gap for r in got.where(F.col("k").eqNullSafe(key)).collect()] == want
    assert U.fold_groups(df.limit(0), ["k"], ["n"], gaps, "k long, gap long").count() == 0


def test_fold_groups_holds_no_whole_group(spark):
    def sizes(rows):
        start = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        total = sum(len(row["body"]) for row in rows)
        yield {"total": total, "grown_kb": resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - start}

    df = spark.range(1_000_000).select(F.lit(1).alias("k"), "id", F.repeat(F.lit("x"), 600).alias("body"))
    row = U.fold_groups(df, ["k"], ["id"], sizes, "total long, grown_kb long").first()
    assert row.total == 600_000_000 and row.grown_kb < 200_000
