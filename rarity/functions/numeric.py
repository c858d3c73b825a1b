"""Small numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a finite double; false for NaN, +inf and -inf; null for null.

    Spark orders NaN above every number, so ``abs(c) < inf`` rejects it too.
    """
    return F.abs(c) < F.lit(INF)


def normalized_zero(c: Column) -> Column:
    """Maps -0.0 to 0.0 so that equal locations group and join together."""
    return F.when(c == 0.0, F.lit(0.0)).otherwise(c)


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """``dx*dx + dy*dy`` in double arithmetic, in that order of operations."""
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy
