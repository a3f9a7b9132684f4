"""Jobs over text_lines against DuckDB, on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quill.plans import text_lines as P
from tests.oracle import assert_same, duck

EXACT = [
    (P.ascii_tokens, P.ASCII_TOKENS_SQL),
    (P.unicode_tokens, P.UNICODE_TOKENS_SQL),
    (P.ascii_word_counts, P.ASCII_WORD_COUNTS_SQL),
    (P.unicode_word_counts, P.UNICODE_WORD_COUNTS_SQL),
    (P.format_word_counts, P.FORMAT_WORD_COUNTS_SQL),
    (P.per_file_word_counts, P.PER_FILE_WORD_COUNTS_SQL),
    (P.word_file_frequency, P.WORD_FILE_FREQUENCY_SQL),
    (P.top_words, P.TOP_WORDS_SQL),
    (P.word_metrics, P.WORD_METRICS_SQL),
    (P.word_length_distribution, P.WORD_LENGTH_DISTRIBUTION_SQL),
    (P.short_long_word_counters, P.SHORT_LONG_WORD_COUNTERS_SQL),
    (P.total_characters, P.TOTAL_CHARACTERS_SQL),
    (P.line_length_histogram, P.LINE_LENGTH_HISTOGRAM_SQL),
    (P.repeated_lines, P.REPEATED_LINES_SQL),
    (P.dedupe_text_lines, P.DEDUPE_TEXT_LINES_SQL),
    (P.file_line_stats, P.FILE_LINE_STATS_SQL),
    (P.split_words_by_length, P.SPLIT_WORDS_BY_LENGTH_SQL),
    (P.tagged_wordcount, P.TAGGED_WORDCOUNT_SQL),
    (P.word_length_histogram, P.WORD_LENGTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_casefold_counts_ignore_case(spark, sf001):
    df = P.casefold_word_counts(spark, sf001)
    total = df.agg(F.sum("n")).first()[0]
    tokens = P.unicode_word_counts(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == tokens
    assert df.where(F.col("word") != F.lower("word")).count() == 0
    assert df.groupBy("word").count().where("count > 1").count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    row = P.approx_distinct_words(spark, sf001).first()
    _, exact = duck(sf001, f"SELECT count(DISTINCT w), (SELECT count(*) FROM text_lines) FROM (SELECT unnest(regexp_extract_all(line, {P._UNICODE})) w FROM text_lines)")
    distinct, lines = exact[0]
    assert abs(row["distinct_words_estimate"] - distinct) <= 0.05 * distinct
    assert row["lines"] == lines


def test_quantiles_within_rank_error(spark, sf001):
    rows = P.approx_word_length_quantiles(spark, sf001).collect()
    _, lens = duck(sf001, f"SELECT length(w) FROM (SELECT unnest(regexp_extract_all(line, {P._UNICODE})) w FROM text_lines)")
    values = [r[0] for r in lens]
    n = len(values)
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        shorter = sum(1 for v in values if v < r["length"])
        at_most = sum(1 for v in values if v <= r["length"])
        assert shorter <= (r["q"] + 0.01) * n
        assert at_most >= (r["q"] - 0.01) * n


def test_frequent_words_bounds(spark, sf001):
    got = {r["word"]: r["n_estimate"] for r in P.frequent_words_sketch(spark, sf001).collect()}
    _, counts = duck(sf001, f"SELECT w, count(*) FROM (SELECT unnest(regexp_extract_all(line, {P._UNICODE})) w FROM text_lines) GROUP BY w")
    exact = dict(counts)
    total = sum(exact.values())
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.0005 * total
        assert abs(est - exact[word]) <= 0.0005 * total


def test_casefold_counts_match_python(spark, sf001):
    import regex
    from collections import Counter, defaultdict

    _, lines = duck(sf001, "SELECT line FROM text_lines")
    counts, spellings = Counter(), defaultdict(set)
    for (line,) in lines:
        for w in regex.findall(r"[\p{L}\p{N}_']+", line):
            counts[w.lower()] += 1
            spellings[w.lower()].add(w)
    got = {r["word"]: (r["n"], r["spellings"]) for r in P.casefold_word_counts(spark, sf001).collect()}
    assert got == {w: (n, len(spellings[w])) for w, n in counts.items()}


def test_five_line_fixture(spark):
    from quill.operators import lines as L
    from quill.operators import words as Wd

    # Made-up lines covering case, apostrophes, blanks, accents, digits and an emoji.
    lines = ["The king, the king's fool", "", " \t ", "café_2 isn't 42", "the fool ' \U0001F353"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    tagged = {(r["output"], r["word"]): r["n"] for r in L.tagged_word_count(df).collect()}
    assert tagged == {
        ("short-words", "The"): 1, ("short-words", "the"): 2, ("short-words", "caf"): 1, ("short-words", "'"): 1,
        ("words", "king"): 1, ("words", "king's"): 1, ("words", "fool"): 2, ("words", "isn't"): 1,
        ("chars", None): 55,
    }
    metrics = Wd.word_metrics(df).first()
    assert (metrics["words"], metrics["word_lengths"], metrics["empty_lines"]) == (11, 41, 2)
    dist = Wd.word_length_distribution(df).first()
    assert (dist["count"], dist["sum"], dist["min"], dist["max"]) == (11, 41, 1, 6)
    counters = {r["tokenizer"]: (r["short_words_count"], r["long_words_count"]) for r in Wd.short_long_word_counters(df).collect()}
    assert counters == {"ascii": (5, 5), "unicode": (5, 6)}
