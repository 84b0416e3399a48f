"""Typing of CSV-born text: empty fields, dd/MM/yyyy dates, '0'/'1' flags, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format of every date written in the candidate and election files.
CSV_DATE_FORMAT = "dd/MM/yyyy"

# Text made only of ASCII digits (\A and \z so that a trailing newline fails).
DIGITS = r"\A[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """An empty field means a missing value; anything else is kept as written."""
    return F.nullif(col(c), F.lit(""))


def text_to_date(c: str | Column, fmt: str = CSV_DATE_FORMAT) -> Column:
    """Parse a date; empty or invalid text (such as 29/02 in a common year) gives null."""
    return F.try_to_date(blank_to_null(c), fmt)


def text_to_bool(c: str | Column) -> Column:
    """'1' is true and '0' false; any other text, or none, is null."""
    c = col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def digits_to_long(c: str | Column) -> Column:
    """A 64-bit id from text made only of digits that fits; else null.

    Float-mangled ids such as ``1.40294E+18`` are not ids and give null; the
    value never passes through a double.
    """
    c = col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def is_bad_long(c: str | Column) -> Column:
    """True for present text that :func:`digits_to_long` cannot type."""
    c = col(c)
    return c.isNotNull() & (c != "") & digits_to_long(c).isNull()


def is_bad_date(c: str | Column, fmt: str = CSV_DATE_FORMAT) -> Column:
    c = col(c)
    return c.isNotNull() & (c != "") & text_to_date(c, fmt).isNull()


def is_bad_bool(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != "") & ~c.isin("0", "1")
