"""Validation patterns for raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from a feed line: space, tab, carriage return, line feed.
FEED_SPACE = " \t\r\n"
# White space trimmed from a point-file line and from each of its two fields.
POINT_SPACE = " \t\r"

# The patterns end with \z: $ would also match before a final line terminator.
# An optional sign and one or more ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An ASCII decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_chars(c: Column, chars: str) -> Column:
    return F.btrim(c, F.lit(chars))


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)
