"""Line-level jobs: character totals, length histograms, repeated and duplicate lines,
per-file statistics and the tagged short/long word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quill.functions.text import (
    ASCII_WORD,
    char_length,
    is_blank,
    power_of_two_bucket,
    tokens,
)


def total_characters(df: DataFrame, text: str = "line") -> DataFrame:
    """(total_chars): sum of line lengths in code points; no row at all without lines."""
    return (
        df.agg(F.count(F.lit(1)).alias("_lines"), F.sum(char_length(text)).alias("total_chars"))
        .where(F.col("_lines") > 0)
        .select(F.col("total_chars").cast("long"))
    )


def line_length_histogram(df: DataFrame, text: str = "line") -> DataFrame:
    """(bucket, lines, chars): bucket 0 for empty lines, b for lengths in [2^(b-1), 2^b)."""
    lengths = df.select(char_length(text).alias("len"))
    return lengths.groupBy(power_of_two_bucket("len").alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("len").cast("long").alias("chars")
    )


def dedupe_lines(
    df: DataFrame, keys: tuple[str, ...] = ("file_path", "line_no", "line")
) -> DataFrame:
    """One row per distinct ``keys`` with ``copies`` = how often it occurs."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def repeated_lines(
    df: DataFrame, text: str = "line", file_col: str = "file_path", pos_col: str = "line_no"
) -> DataFrame:
    """(line, places, files) for non-blank line texts found at two or more places.

    Three combinable aggregations: distinct places, places per (line, file),
    then per line. No stage collects a group's rows.
    """
    places = (
        df.where(~is_blank(text))
        .groupBy(text, file_col, pos_col)
        .agg(F.lit(1).alias("_one"))
        .groupBy(text, file_col)
        .agg(F.count(F.lit(1)).alias("places"))
    )
    return (
        places.groupBy(text)
        .agg(F.sum("places").cast("long").alias("places"), F.count(F.lit(1)).alias("files"))
        .where(F.col("places") >= 2)
        .select(F.col(text).alias("line"), "places", "files")
    )


def file_line_stats(
    df: DataFrame, text: str = "line", file_col: str = "file_path", pos_col: str = "line_no"
) -> DataFrame:
    """Per file: lines, blank_lines, chars, longest, first_line_no, last_line_no.

    Exactly repeated rows count once; line numbers count once each.
    """
    distinct_rows = df.groupBy(file_col, pos_col, text).agg(F.lit(1).alias("_one"))
    per_line = distinct_rows.groupBy(file_col, pos_col).agg(
        F.max(is_blank(text).cast("int")).alias("blank"),
        F.sum(char_length(text)).alias("chars"),
        F.max(char_length(text)).alias("longest"),
    )
    return per_line.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("blank").cast("long").alias("blank_lines"),
        F.sum("chars").cast("long").alias("chars"),
        F.max("longest").cast("long").alias("longest"),
        F.min(pos_col).cast("long").alias("first_line_no"),
        F.max(pos_col).cast("long").alias("last_line_no"),
    )


def split_words_by_length(
    df: DataFrame,
    text: str = "line",
    keep: tuple[str, ...] = ("file_path", "line_no"),
    max_short: int = 3,
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Three tagged outputs in one generator pass.

    Per line: one ``chars`` row (word NULL, value = length), then one row per
    token in order, tagged ``short`` (at most ``max_short`` characters) or
    ``words``, with value = the token's 1-based position.
    """
    toks = tokens(text, pattern)
    chars = F.array(
        F.struct(
            F.lit("chars").alias("output"),
            F.lit(None).cast("string").alias("word"),
            char_length(text).alias("value"),
        )
    )
    words = F.transform(
        toks,
        lambda w, i: F.struct(
            F.when(F.length(w) <= max_short, F.lit("short")).otherwise(F.lit("words")).alias("output"),
            w.alias("word"),
            (i + 1).cast("long").alias("value"),
        ),
    )
    return df.select(*keep, F.inline(F.concat(chars, words)))


def short_long_metrics(tagged: DataFrame) -> tuple[DataFrame, object]:
    """Attach short/long word counters to a tagged frame; returns (frame, Observation).

    The counters are filled by the first action on the returned frame.
    """
    obs = Observation("short_long_words")
    observed = tagged.observe(
        obs,
        F.count_if(F.col("output").isin("short", "short-words")).alias("short_words_count"),
        F.count_if(F.col("output") == "words").alias("long_words_count"),
    )
    return observed, obs


def tagged_word_count(
    df: DataFrame, text: str = "line", max_short: int = 3, pattern: str = ASCII_WORD
) -> DataFrame:
    """(output, word, n, line_text): short-word counts, long-word counts and a ``chars`` total.

    Every line contributes one ``chars`` element weighted by its length and each
    token an element weighted 1, so a single scan and a single combinable
    aggregation produce all three outputs. No lines means no ``chars`` row.
    """
    toks = tokens(text, pattern)
    elements = F.concat(
        F.array(
            F.struct(
                F.lit("chars").alias("output"),
                F.lit(None).cast("string").alias("word"),
                char_length(text).alias("w"),
            )
        ),
        F.transform(
            toks,
            lambda t: F.struct(
                F.when(F.length(t) <= max_short, F.lit("short-words"))
                .otherwise(F.lit("words"))
                .alias("output"),
                t.alias("word"),
                F.lit(1).cast("long").alias("w"),
            ),
        ),
    )
    counts = (
        df.select(F.inline(elements))
        .groupBy("output", "word")
        .agg(F.sum("w").cast("long").alias("n"))
    )
    return counts.select(
        "output",
        "word",
        "n",
        F.when(F.col("word").isNull(), F.col("n").cast("string"))
        .otherwise(F.format_string("%s: %d", F.col("word"), F.col("n")))
        .alias("line_text"),
    )
