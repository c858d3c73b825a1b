"""Parameters that are either one value for the whole job or a column per key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param(value) -> Column:
    """A float/int becomes a literal; a string names a column; a Column passes through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)
