"""Jobs over the ``text_lines`` table (file_path, line_no, line).

Each job takes ``(spark, folder)``, reads ``<folder>/text_lines.parquet`` and
returns a DataFrame. Where a DuckDB statement can state the result exactly, it
sits next to the job as ``<NAME>_SQL`` and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import ASCII_WORD
from quill.operators import lines as L
from quill.operators import words as W
from quill.operators.common import spread
from quill.operators.sinks import LOG, write_by_status, write_text_outputs
from quill.session import work_dir
from quill.sources.tables import read_table

# Regular expressions shared by the DuckDB statements below.
_ASCII = "'[A-Za-z'']+'"
_UNICODE = r"'[\p{L}\p{N}_'']+'"
_BLANK = r"'^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]*$'"


def text_lines(spark: SparkSession, folder: str, columns=("file_path", "line_no", "line")) -> DataFrame:
    """The line table, spread over the cluster when its scan is narrow."""
    return spread(read_table(spark, folder, "text_lines", list(columns)))


def ascii_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ASCII word occurrence: file_path, line_no, position, word."""
    return W.explode_tokens(text_lines(spark, folder), "line", ASCII_WORD, keep=["file_path", "line_no"])


ASCII_TOKENS_SQL = f"""
SELECT file_path, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT file_path, line_no, regexp_extract_all(line, {_ASCII}) AS t FROM text_lines)
"""


def unicode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Unicode word occurrence: file_path, line_no, position, word."""
    return W.explode_tokens(text_lines(spark, folder), "line", keep=["file_path", "line_no"])


UNICODE_TOKENS_SQL = f"""
SELECT file_path, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT file_path, line_no, regexp_extract_all(line, {_UNICODE}) AS t FROM text_lines)
"""


def ascii_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n): occurrences of each ASCII word, case kept."""
    return W.ascii_word_counts(text_lines(spark, folder, ["line"]))


ASCII_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, {_ASCII})) AS word FROM text_lines)
GROUP BY word
"""


def unicode_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n): occurrences of each Unicode word, case kept."""
    return W.word_counts(text_lines(spark, folder, ["line"]))


UNICODE_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, {_UNICODE})) AS word FROM text_lines)
GROUP BY word
"""


def format_word_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``word: n`` lines of the ASCII word counts, also written as a text output."""
    formatted = W.format_counts(W.ascii_word_counts(text_lines(spark, folder, ["line"])))
    target = output or f"{work_dir(spark, 'format_word_counts')}/word-counts"
    formatted.write.mode("overwrite").text(target)
    return spark.read.text(target).select(F.col("value").alias("line_text"))


FORMAT_WORD_COUNTS_SQL = f"""
SELECT word || ': ' || CAST(count(*) AS VARCHAR) AS line_text
FROM (SELECT unnest(regexp_extract_all(line, {_ASCII})) AS word FROM text_lines)
GROUP BY word
"""


def casefold_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n, spellings): Unicode words counted with case ignored."""
    return W.casefold_word_counts(text_lines(spark, folder, ["line"]))


CASEFOLD_WORD_COUNTS_SQL = f"""
SELECT lower(word) AS word, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT word) AS BIGINT) AS spellings
FROM (SELECT unnest(regexp_extract_all(line, {_UNICODE})) AS word FROM text_lines)
GROUP BY lower(word)
"""


def per_file_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, word, n): occurrences of each Unicode word per source file."""
    return W.per_file_word_counts(text_lines(spark, folder, ["file_path", "line"]))


PER_FILE_WORD_COUNTS_SQL = f"""
SELECT file_path, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT file_path, unnest(regexp_extract_all(line, {_UNICODE})) AS word FROM text_lines)
GROUP BY file_path, word
"""


def file_word_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, word, n, tf_idf): the weight of each word of each file, to find what files are about."""
    return W.file_word_weights(text_lines(spark, folder, ["file_path", "line"]))


FILE_WORD_TFIDF_SQL = f"""
WITH c AS (SELECT file_path, word, CAST(count(*) AS BIGINT) AS n
           FROM (SELECT file_path, unnest(regexp_extract_all(line, {_UNICODE})) AS word FROM text_lines) GROUP BY 1, 2)
SELECT file_path, word, n,
       n / sum(n) OVER (PARTITION BY file_path)
         * ln((SELECT count(*) FROM (SELECT DISTINCT file_path FROM c)) / count(*) OVER (PARTITION BY word)) AS tf_idf
FROM c
"""


def word_file_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(word, files, n): files containing each Unicode word and its total count."""
    return W.word_file_frequency(text_lines(spark, folder, ["file_path", "line"]))


WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, CAST(count(DISTINCT file_path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS n
FROM (SELECT file_path, unnest(regexp_extract_all(line, {_UNICODE})) AS word FROM text_lines)
GROUP BY word
"""


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent Unicode words."""
    return W.top_words(text_lines(spark, folder, ["line"]), k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n
      FROM (SELECT unnest(regexp_extract_all(line, {_UNICODE})) AS word FROM text_lines)
      GROUP BY word)
ORDER BY n DESC, word LIMIT 100
"""


def word_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines, words, word_lengths and empty_lines of the text lines."""
    return W.word_metrics(text_lines(spark, folder, ["line"]))


WORD_METRICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(len(t)), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(list_sum(list_transform(t, lambda x: length(x)))), 0) AS BIGINT) AS word_lengths,
       CAST(count(*) FILTER (WHERE regexp_matches(line, {_BLANK})) AS BIGINT) AS empty_lines
FROM (SELECT line, regexp_extract_all(line, {_UNICODE}) AS t FROM text_lines)
"""


def word_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """One row: count, sum, min, max and mean of Unicode word lengths."""
    return W.word_length_distribution(text_lines(spark, folder, ["line"]))


WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT CAST(count(w) AS BIGINT) AS count, CAST(coalesce(sum(length(w)), 0) AS BIGINT) AS sum,
       CAST(min(length(w)) AS BIGINT) AS min, CAST(max(length(w)) AS BIGINT) AS max,
       CASE WHEN count(w) = 0 THEN NULL ELSE sum(length(w)) / count(w) END AS mean
FROM (SELECT unnest(regexp_extract_all(line, {_UNICODE})) AS w FROM text_lines)
"""


def short_long_word_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Short (at most 3 characters) and long word counts under both tokenizers."""
    return W.short_long_word_counters(text_lines(spark, folder, ["line"]))


SHORT_LONG_WORD_COUNTERS_SQL = f"""
SELECT tokenizer, CAST(count(*) FILTER (WHERE length(w) <= 3) AS BIGINT) AS short_words_count,
       CAST(count(*) FILTER (WHERE length(w) > 3) AS BIGINT) AS long_words_count
FROM (SELECT 'ascii' AS tokenizer, unnest(regexp_extract_all(line, {_ASCII})) AS w FROM text_lines
      UNION ALL SELECT 'unicode', unnest(regexp_extract_all(line, {_UNICODE})) FROM text_lines
      UNION ALL SELECT 'ascii', NULL UNION ALL SELECT 'unicode', NULL)
GROUP BY tokenizer
"""


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct-word estimate (within about 1%) and exact line count."""
    return W.approx_distinct_words(text_lines(spark, folder, ["line"]))


def approx_word_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of word lengths from a quantile sketch."""
    return W.word_length_quantiles(text_lines(spark, folder, ["line"]))


def frequent_words_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Words with at least 0.1% of all word occurrences, with their counts."""
    return W.frequent_words(text_lines(spark, folder, ["line"]), support=0.001)


def total_characters(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total code points of all lines; no row without lines."""
    return L.total_characters(text_lines(spark, folder, ["line"]))


TOTAL_CHARACTERS_SQL = """
SELECT CAST(sum(length(line)) AS BIGINT) AS total_chars FROM text_lines HAVING count(*) > 0
"""


def line_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket, lines, chars) of line lengths in powers of two."""
    return L.line_length_histogram(text_lines(spark, folder, ["line"]))


LINE_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN length(line) = 0 THEN 0 ELSE length(bin(length(line))) END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(length(line)) AS BIGINT) AS chars
FROM text_lines GROUP BY 1
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line, places, files) for non-blank line texts found at two or more places."""
    return L.repeated_lines(text_lines(spark, folder))


REPEATED_LINES_SQL = f"""
SELECT line, CAST(count(*) AS BIGINT) AS places, CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM (SELECT DISTINCT file_path, line_no, line FROM text_lines WHERE NOT regexp_matches(line, {_BLANK}))
GROUP BY line HAVING count(*) >= 2
"""


def dedupe_text_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct (file_path, line_no, line) rows with their copy counts, written as a table."""
    target = output or f"{work_dir(spark, 'dedupe_text_lines')}/text_lines_clean"
    L.dedupe_lines(text_lines(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


DEDUPE_TEXT_LINES_SQL = """
SELECT file_path, line_no, line, CAST(count(*) AS BIGINT) AS copies FROM text_lines GROUP BY ALL
"""


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, blank lines, characters, longest line, first and last line number."""
    return L.file_line_stats(text_lines(spark, folder))


FILE_LINE_STATS_SQL = f"""
SELECT file_path, CAST(count(*) AS BIGINT) AS lines, CAST(sum(blank) AS BIGINT) AS blank_lines,
       CAST(sum(chars) AS BIGINT) AS chars, CAST(max(longest) AS BIGINT) AS longest,
       CAST(min(line_no) AS BIGINT) AS first_line_no, CAST(max(line_no) AS BIGINT) AS last_line_no
FROM (SELECT file_path, line_no, max(CAST(regexp_matches(line, {_BLANK}) AS INTEGER)) AS blank,
             sum(length(line)) AS chars, max(length(line)) AS longest
      FROM (SELECT DISTINCT file_path, line_no, line FROM text_lines) GROUP BY file_path, line_no)
GROUP BY file_path
"""


def split_words_by_length(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per line a ``chars`` row, then each ASCII token tagged ``short`` or ``words``.

    The three are written as ``<output>/output=<tag>``; the number of short and of long words
    is logged.
    """
    tagged, metrics = L.short_long_metrics(L.split_words_by_length(text_lines(spark, folder)))
    written = write_by_status(tagged, output or work_dir(spark, "split_words_by_length"), "output")
    LOG.info("split words metrics: %s", metrics.get)
    return written.select(*tagged.columns)


SPLIT_WORDS_BY_LENGTH_SQL = f"""
SELECT file_path, line_no, 'chars' AS output, CAST(NULL AS VARCHAR) AS word, CAST(length(line) AS BIGINT) AS value
FROM text_lines
UNION ALL
SELECT file_path, line_no, CASE WHEN length(word) <= 3 THEN 'short' ELSE 'words' END, word, CAST(pos AS BIGINT)
FROM (SELECT file_path, line_no, generate_subscripts(t, 1) AS pos, unnest(t) AS word
      FROM (SELECT file_path, line_no, regexp_extract_all(line, {_ASCII}) AS t FROM text_lines))
"""


def tagged_wordcount(spark: SparkSession, folder: str, output_prefix: str | None = None) -> DataFrame:
    """Short-word counts, long-word counts and the character total, as three text outputs.

    The aggregated counts are checkpointed once to the shared folder, the three
    outputs are written from that checkpoint, and the checkpointed rows are
    returned. Short and long token counts are logged as job metrics.
    """
    return tagged_wordcount_of(text_lines(spark, folder, ["line"]), output_prefix or f"{work_dir(spark, 'tagged_wordcount')}/out")


def tagged_wordcount_of(lines: DataFrame, output_prefix: str, text: str = "line") -> DataFrame:
    """Tagged word counts of ``lines``, checkpointed and written as three text outputs."""
    obs = Observation("tagged_word_count")
    counts = L.tagged_word_count(lines, text).observe(
        obs,
        F.sum(F.when(F.col("output") == "short-words", F.col("n")).otherwise(0)).alias("short_words_count"),
        F.sum(F.when(F.col("output") == "words", F.col("n")).otherwise(0)).alias("long_words_count"),
    )
    counts = counts.checkpoint()
    LOG.info("tagged word count metrics: %s", obs.get)
    write_text_outputs(counts, output_prefix, ["chars", "short-words", "words"])
    return counts


TAGGED_WORDCOUNT_SQL = f"""
SELECT CASE WHEN length(word) <= 3 THEN 'short-words' ELSE 'words' END AS output, word,
       CAST(count(*) AS BIGINT) AS n, word || ': ' || CAST(count(*) AS VARCHAR) AS line_text
FROM (SELECT unnest(regexp_extract_all(line, {_ASCII})) AS word FROM text_lines)
GROUP BY word
UNION ALL
SELECT 'chars', NULL, CAST(sum(length(line)) AS BIGINT), CAST(sum(length(line)) AS VARCHAR)
FROM text_lines HAVING count(*) > 0
"""


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """(length, words): how many Unicode words have each length in code points."""
    words = W.explode_tokens(text_lines(spark, folder, ["line"]), "line", position=None)
    return words.groupBy(F.length("word").cast("long").alias("length")).agg(F.count(F.lit(1)).alias("words"))


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length(w) AS BIGINT) AS length, CAST(count(*) AS BIGINT) AS words
FROM (SELECT unnest(regexp_extract_all(line, {_UNICODE})) AS w FROM text_lines) GROUP BY 1
"""


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """(first, second, n, strength): how strongly neighbouring words of the lines attract each other."""
    return W.collocations(text_lines(spark, folder, ["line"]))


WORD_COLLOCATIONS_SQL = f"""
WITH w AS (SELECT regexp_extract_all(line, {_UNICODE}) AS w FROM text_lines),
     p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM w WHERE len(w) > 1),
     c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL)
SELECT first, second, CAST(n AS BIGINT) AS n,
       ln(n * CAST((SELECT count(*) FROM p) AS DOUBLE) / (CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) * sum(n) OVER (PARTITION BY second))) AS strength
FROM c
"""
