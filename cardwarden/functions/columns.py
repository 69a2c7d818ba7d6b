"""Scalar column functions shared by the loaders and the rules.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The very end of a text; "$" also matches before a final line break.
END_OF_TEXT = r"(?![\s\S])"
# A transaction time as the files write it: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)" + END_OF_TEXT
# An amount: optional minus, digits, optionally one comma or dot and digits.
AMOUNT_TEXT = r"^-?\d+([.,]\d+)?" + END_OF_TEXT


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(last: Column | str, first: Column | str, patronymic: Column | str) -> Column:
    """Names joined by single spaces, null parts skipped (all null gives '')."""
    return F.concat_ws(" ", _c(last), _c(first), _c(patronymic))


def is_timestamp_text(col: Column | str) -> Column:
    """True when the text has the exact shape yyyy-MM-dd HH:mm:ss."""
    return _c(col).rlike(TIMESTAMP_TEXT)


def parse_timestamp(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz; null when it does not match.

    The shape leaves no room for a time zone, so the result does not depend on
    the session's; impossible dates such as February 30 give null.
    """
    c = _c(col)
    return F.when(is_timestamp_text(c), c.try_cast("timestamp_ntz"))


def is_amount_text(col: Column | str) -> Column:
    """True when the text is an optional minus, digits and an optional fraction."""
    return _c(col).rlike(AMOUNT_TEXT)


def parse_amount(col: Column | str) -> Column:
    """Decimal-comma (or dot) text to decimal(16,2), rounded half up; null when unreadable."""
    c = _c(col)
    text = F.translate(c, ",", ".")
    return F.when(is_amount_text(c), text.try_cast("decimal(16,2)")).cast("decimal(16,2)")


def text_length(col: Column | str) -> Column:
    """Length in characters (code points)."""
    return F.char_length(_c(col))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``; null if either is null."""
    return F.timestamp_diff("SECOND", _c(earlier), _c(later)).cast("bigint")


def hour_component(gap_seconds: Column) -> Column:
    """Hour field of a gap: floor(hours) mod 24."""
    return F.floor(gap_seconds / F.lit(3600)) % F.lit(24)


def minute_component(gap_seconds: Column) -> Column:
    """Minute field of a gap: floor(minutes) mod 60."""
    return F.floor(gap_seconds / F.lit(60)) % F.lit(60)


def day_start(date_col: Column | str) -> Column:
    """Midnight of a date as timestamp_ntz."""
    return _c(date_col).cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp_ntz literal, independent of any time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")
