"""Word tokens, word counts, word metrics and word sketches over a text column.

Every operator takes a DataFrame and the name of its text column and returns a
DataFrame. Counting is a ``groupBy`` with map-side partial aggregation, so a
very frequent word costs one partial row per task, not one row per occurrence.
Metrics that need no per-word grouping are computed per line from the token
array (no explode) and then summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.functions.text import (
    ASCII_WORD,
    TOKENIZERS,
    UNICODE_WORD,
    count_short,
    is_blank,
    tokens,
    total_length,
)


def explode_tokens(
    df: DataFrame,
    text: str = "line",
    pattern: str = UNICODE_WORD,
    keep: Sequence[str] = (),
    position: str | None = "position",
) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``position``, ``word``."""
    toks = tokens(text, pattern)
    if position is None:
        return df.select(*keep, F.explode(toks).alias("word"))
    return df.select(*keep, F.posexplode(toks).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(position), "word"
    )


def word_counts(df: DataFrame, text: str = "line", pattern: str = UNICODE_WORD) -> DataFrame:
    """(word, n): occurrences of each distinct word, case-sensitive."""
    return (
        explode_tokens(df, text, pattern, position=None)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ascii_word_counts(df: DataFrame, text: str = "line") -> DataFrame:
    """(word, n) over ASCII word runs."""
    return word_counts(df, text, ASCII_WORD)


def format_counts(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """(line_text) rendered as ``word: n``."""
    return counts.select(F.format_string("%s: %d", F.col(word), F.col(n)).alias("line_text"))


def casefold_word_counts(
    df: DataFrame, text: str = "line", pattern: str = UNICODE_WORD
) -> DataFrame:
    """(word, n, spellings) over lower-cased words.

    Lower-casing is Java's full default mapping (final sigma and dotted I
    included), without locale rules. Counting by (lowered, original) first keeps
    both aggregation stages combinable map-side.
    """
    by_spelling = (
        explode_tokens(df, text, pattern, position=None)
        .groupBy(F.lower("word").alias("lowered"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return by_spelling.groupBy(F.col("lowered").alias("word")).agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("spellings")
    )


def per_file_word_counts(
    df: DataFrame, text: str = "line", file_col: str = "file_path", pattern: str = UNICODE_WORD
) -> DataFrame:
    """(file, word, n): occurrences of each word in each file."""
    return (
        explode_tokens(df, text, pattern, keep=[file_col], position=None)
        .groupBy(file_col, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def file_word_weights(
    df: DataFrame, text: str = "line", file_col: str = "file_path", pattern: str = UNICODE_WORD
) -> DataFrame:
    """(file, word, n, tf_idf): how typical each word is of its file.

    ``tf_idf`` is the word's share of the file's words times the logarithm of all files over
    the files that have the word; a word of every file weighs 0.
    """
    counts = per_file_word_counts(df, text, file_col, pattern)
    sizes = counts.groupBy(F.col(file_col).alias("_file")).agg(F.sum("n").alias("_words"))
    files = sizes.agg(F.count(F.lit(1)).alias("_files"))
    spread_of = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_with_word"))
    share = F.col("n") / F.col("_words")
    return (
        counts.join(sizes, F.col(file_col).eqNullSafe(F.col("_file")))
        .join(spread_of, "word")
        .withColumn("_files", files.scalar())
        .select(file_col, "word", "n", (share * F.ln(F.col("_files") / F.col("_with_word"))).alias("tf_idf"))
    )


def word_file_frequency(
    df: DataFrame, text: str = "line", file_col: str = "file_path", pattern: str = UNICODE_WORD
) -> DataFrame:
    """(word, files, n): distinct files containing each word, and its total count."""
    return (
        per_file_word_counts(df, text, file_col, pattern)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("n"))
    )


def top_words(
    df: DataFrame, k: int = 100, text: str = "line", pattern: str = UNICODE_WORD
) -> DataFrame:
    """(rank, word, n): the ``k`` most frequent words, ties by word in code-point order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of
    at most k rows per task, so the word counts are never fully sorted.
    """
    top = word_counts(df, text, pattern).orderBy(F.desc("n"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def _per_line_word_stats(df: DataFrame, text: str, pattern: str) -> DataFrame:
    toks = tokens(text, pattern)
    return df.select(
        F.size(toks).cast("long").alias("words"),
        total_length(toks).alias("word_lengths"),
        F.array_min(F.transform(toks, lambda w: F.length(w))).cast("long").alias("min_len"),
        F.array_max(F.transform(toks, lambda w: F.length(w))).cast("long").alias("max_len"),
        count_short(toks).alias("short"),
        is_blank(text).alias("blank"),
    )


def word_metrics(df: DataFrame, text: str = "line", pattern: str = UNICODE_WORD) -> DataFrame:
    """One row: lines, words, word_lengths, empty_lines (all 0 without rows)."""
    stats = _per_line_word_stats(df, text, pattern)
    return stats.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum("word_lengths"), F.lit(0)).cast("long").alias("word_lengths"),
        F.count_if(F.col("blank")).cast("long").alias("empty_lines"),
    )


def word_length_distribution(
    df: DataFrame, text: str = "line", pattern: str = UNICODE_WORD
) -> DataFrame:
    """One row: count, sum, min, max, mean of word lengths in code points."""
    stats = _per_line_word_stats(df, text, pattern)
    count = F.coalesce(F.sum("words"), F.lit(0)).cast("long")
    total = F.coalesce(F.sum("word_lengths"), F.lit(0)).cast("long")
    return stats.agg(
        count.alias("count"),
        total.alias("sum"),
        F.min("min_len").alias("min"),
        F.max("max_len").alias("max"),
        F.try_divide(total.cast("double"), F.nullif(count, F.lit(0))).alias("mean"),
    )


def short_long_word_counters(
    df: DataFrame, text: str = "line", max_len: int = 3
) -> DataFrame:
    """(tokenizer, short_words_count, long_words_count) for both tokenizers in one scan."""
    cols = []
    for name, pattern in TOKENIZERS.items():
        toks = tokens(text, pattern)
        cols.append(F.size(toks).cast("long").alias(f"{name}_all"))
        cols.append(count_short(toks, max_len).alias(f"{name}_short"))
    sums = df.select(*cols).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in
          [f"{n}_{k}" for n in TOKENIZERS for k in ("all", "short")]]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("tokenizer"),
                F.col(f"{name}_short").alias("short_words_count"),
                (F.col(f"{name}_all") - F.col(f"{name}_short")).alias("long_words_count"),
            )
            for name in TOKENIZERS
        ]
    )
    return sums.select(F.inline(rows))


def approx_distinct_words(
    df: DataFrame, text: str = "line", pattern: str = UNICODE_WORD, rsd: float = 0.01
) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct words (relative SD ``rsd``) and exact line count.

    Each task builds a sketch of fixed size and only sketches are shuffled.
    """
    # posexplode_outer keeps one row (position NULL) for a line without words, so
    # the first row of each line counts the lines in the same pass.
    words = df.select(F.posexplode_outer(tokens(text, pattern)).alias("pos", "word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_estimate"),
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).cast("long").alias("lines"),
    )


def word_length_quantiles(
    df: DataFrame,
    qs: Sequence[float] = (0.5, 0.9, 0.99),
    text: str = "line",
    pattern: str = UNICODE_WORD,
    accuracy: int = 10_000,
) -> DataFrame:
    """(q, length) from a mergeable quantile sketch with rank error about 1/accuracy.

    No words gives no rows.
    """
    lengths = explode_tokens(df, text, pattern, position=None).select(
        F.length("word").alias("len")
    )
    est = lengths.agg(F.percentile_approx("len", list(qs), accuracy).alias("v"))
    return (
        est.where(F.col("v").isNotNull())
        .select(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("length")).alias("z"))
        .select(F.inline("z"))
        .select(F.col("q").cast("double"), F.col("length").cast("long"))
    )


def frequent_words(
    df: DataFrame, support: float = 0.001, text: str = "line", pattern: str = UNICODE_WORD
) -> DataFrame:
    """(word, n_estimate): every word whose count is at least ``support`` of all occurrences.

    Counts are exact (combined map-side), so the reported counts have no error and
    no word below the support is listed. The total is a scalar subquery summing
    the token-array sizes per line, which needs no shuffle of words.
    """
    counts = word_counts(df, text, pattern)
    total = df.select(F.sum(F.size(tokens(text, pattern)))).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select(
        "word", F.col("n").alias("n_estimate")
    )


def collocations(lines: DataFrame, text: str = "line", pattern: str = UNICODE_WORD) -> DataFrame:
    """(first, second, n, strength) for words that follow each other in a line.

    ``strength`` is ln(n * P / (a * b)) with P pairs in all, a of them with the same first and
    b with the same second word: 0 where words meet as often as by chance.
    """
    words = lines.select(tokens(text, pattern).alias("w")).where(F.size("w") > 1)
    after = F.slice("w", F.lit(2), F.size("w") - 1)
    pair = F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), after.alias("second")))
    pairs = words.select(pair.alias("p")).groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
    pairs = pairs.agg(F.count(F.lit(1)).alias("n"))
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("b"))
    total = words.agg(F.sum(F.size("w") - 1).cast("double")).scalar()
    strength = F.log(F.col("n") * total / (F.col("a").cast("double") * F.col("b")))
    return pairs.join(firsts, "first").join(seconds, "second").select("first", "second", "n", strength.alias("strength"))
