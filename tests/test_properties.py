"""Property checks: Spark tokenizers and white-space rules agree with Python on random text,
and the counting plans stay inside the JVM with pruned scans."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quill.functions.text import ASCII_WORD, UNICODE_WORD, is_blank, strip_white_space, tokens
from quill.plans import text_lines as P

# Characters chosen to hit every rule: ASCII letters and digits, apostrophe,
# underscore, accented and combining letters, CJK, Cyrillic, Arabic-Indic digits,
# emoji, tabs, CR, no-break and ideographic spaces, zero-width space, U+0085.
ALPHABET = list("aZ09'_ -.,é") + ["é", "中", "Ж", "٣", "\U0001F353", "\t", "\r", " ", "　", "​", "\u0085", " ", "\x1c"]

TEXT = st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join)

WS = "".join(chr(c) for c in [*range(9, 14), *range(0x1C, 0x20), 0x85, 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_tokenizers_and_blanks_agree_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    rows = df.select(
        "i",
        tokens("line", ASCII_WORD).alias("a"),
        tokens("line", UNICODE_WORD).alias("u"),
        is_blank("line").alias("blank"),
        strip_white_space("line").alias("stripped"),
    ).collect()
    for r in rows:
        t = texts[r["i"]]
        assert r["a"] == regex.findall(r"[A-Za-z']+", t)
        assert r["u"] == regex.findall(r"[\p{L}\p{N}_']+", t)
        assert r["stripped"] == t.strip(WS)
        assert r["blank"] == (t.strip(WS) == "")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plans_stay_in_the_jvm(spark, sf001):
    for job in (P.unicode_word_counts, P.word_metrics, P.tagged_wordcount, P.top_words):
        df = job(spark, sf001)
        df.collect()
        text = _plan(df)
        for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
            assert python_node not in text, (job.__name__, python_node)


def test_word_count_reads_one_column_and_combines_map_side(spark, sf001):
    df = P.unicode_word_counts(spark, sf001)
    df.collect()
    text = _plan(df)
    assert "struct<line:string>" in text
    assert text.count("HashAggregate") >= 2
    assert df.agg(F.sum("n")).first()[0] > 0
