"""Joins with a side that is usually small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every task.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Joins ``big`` with ``small``, broadcasting ``small`` only after counting it.

    Below ``max_rows`` rows the small side is shipped to every task and ``big``
    is not shuffled (a key holding a third of ``big`` costs nothing extra).
    Above it, the join is left to the planner: a shuffled join whose skewed
    partitions adaptive execution splits.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
