"""Column expressions for words, white space and line lengths.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters and the apostrophe: "café_2" gives "caf".
ASCII_WORD = r"[A-Za-z']+"

# Maximal runs of Unicode letters (L*), numbers (N*), the underscore and the
# apostrophe. Combining marks (M*) end a word, so no normalization is implied.
UNICODE_WORD = r"[\p{L}\p{N}_']+"

# White space removed by a strip: U+0009-U+000D, U+001C-U+001F, U+0085 and the
# separator categories Z* (Zs, Zl, Zp). This is the set Python's str.strip uses.
WHITE_SPACE_CLASS = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"

# ASCII white space stripped from raw byte lines: 0x09-0x0D and 0x20.
ASCII_SPACE_CLASS = r"[\t-\r ]"

TOKENIZERS = {"ascii": ASCII_WORD, "unicode": UNICODE_WORD}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, pattern: str = UNICODE_WORD) -> Column:
    """Array of the maximal matches of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def ascii_tokens(text: str | Column) -> Column:
    """Array of the ASCII word runs of ``text`` (letters and the apostrophe)."""
    return tokens(text, ASCII_WORD)


def unicode_tokens(text: str | Column) -> Column:
    """Array of the Unicode word runs of ``text`` (letters, numbers, '_' and the apostrophe)."""
    return tokens(text, UNICODE_WORD)


def strip_white_space(text: str | Column) -> Column:
    """``text`` without white space at either end (the str.strip set)."""
    return F.regexp_replace(
        _col(text), rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", ""
    )


def is_blank(text: str | Column) -> Column:
    """True when nothing but white space remains; NULL stays NULL."""
    return _col(text).rlike(rf"\A{WHITE_SPACE_CLASS}*\z")


def char_length(text: str | Column) -> Column:
    """Length in Unicode code points as a bigint."""
    return F.length(_col(text)).cast("long")


def total_length(words: str | Column) -> Column:
    """Sum of the code-point lengths of an array of strings (0 for an empty array)."""
    return F.aggregate(
        _col(words), F.lit(0).cast("long"), lambda acc, w: acc + F.length(w).cast("long")
    )


def count_short(words: str | Column, max_len: int = 3) -> Column:
    """Number of array elements of at most ``max_len`` code points."""
    return F.size(F.filter(_col(words), lambda w: F.length(w) <= max_len)).cast("long")


def drop_trailing_cr(text: str | Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(text), r"\r\z", "")


def strip_ascii_space_bytes(data: str | Column) -> Column:
    """Strip bytes 0x09-0x0D and 0x20 from both ends of a binary value.

    The bytes go through ISO-8859-1, which maps each byte to one character and
    back, so invalid UTF-8, NUL bytes and byte order marks survive untouched.
    """
    as_latin1 = F.decode(_col(data), "ISO-8859-1")
    stripped = F.regexp_replace(
        as_latin1, rf"\A{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+\z", ""
    )
    return F.encode(stripped, "ISO-8859-1")


def power_of_two_bucket(length: str | Column) -> Column:
    """0 for 0, else b such that 2^(b-1) <= length < 2^b (the bit length)."""
    n = _col(length).cast("long")
    return F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")
