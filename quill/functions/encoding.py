"""UTF-8 checks and conversions between payload bytes and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(data: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8.

    Overlong forms, encoded surrogates and code points above U+10FFFF are
    rejected. The cast to string keeps the raw bytes, so nothing is replaced
    before the check.
    """
    return F.is_valid_utf8(_col(data).cast("string"))


def utf8_text(data: str | Column) -> Column:
    """The text of a UTF-8 payload, unchanged; NULL when it is not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))


def utf8_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(_col(text), "UTF-8")
