"""Grid cells for the approximate outlier method.

A cell has side ``d / (2*sqrt(2))``, so that any two points of a 3x3 block of cells
around a point are closer than ``d`` and anything outside the 7x7 block is farther.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The double nearest 2*sqrt(2); the cell side is d divided by it.
TWO_SQRT2 = 2.0 * math.sqrt(2.0)


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def cell_side(d) -> Column:
    return as_column(d) / F.lit(TWO_SQRT2)


def floor_quotient(x: Column, side: Column) -> Column:
    """Floor of the exact quotient ``x / side`` of two doubles, as a bigint.

    Rounding ``x / side`` first would give 10 for ``1.0 / 0.1``, while the exact
    quotient is just below 10.  The remainder ``x % side`` is exact, so
    ``(x - r) / side`` is within rounding of the integer truncation; a negative
    remainder moves the result down by one (floor, not truncation).
    """
    r = x % side
    return (F.rint((x - r) / side) - F.when(r < 0, F.lit(1.0)).otherwise(F.lit(0.0))).cast("long")


def cell_index(c: Column, d) -> Column:
    return floor_quotient(c, cell_side(d))
