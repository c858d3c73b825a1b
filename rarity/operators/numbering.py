"""Dense 0-based positions in a sort order, computed without a global window.

A window ordered over a whole partition key puts every row of that key into one
task; with one key holding a third of the rows that task becomes the job.  Here
rows are first cut into blocks that follow the sort order (for example
``seq >> 16``), so each block holds a bounded number of rows.  A small table of
block totals gives every block its offset, and a window inside each block gives
the local rank.  Two narrow aggregations and one shuffle of the rows.

Numbers that are sparse fill many blocks with few rows each.  ``number_by`` therefore adds up
blocks of blocks: no window sees more than 2**16 rows or 2**24 blocks of a key, whatever
64-bit numbers its rows have.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A block holds 2**BLOCK_BITS consecutive numbers, and a group 2**GROUP_BITS consecutive blocks.
BLOCK_BITS = 16
GROUP_BITS = 24


def _offsets(totals: DataFrame, parts: list[str], total_col: str | None) -> DataFrame:
    """Adds ``_blk_off``, the sum of ``_blk_rows`` before each block ``_blk`` of its key: first by groups, then inside each."""
    def before(keys: list[str], order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_blk_rows").over(window), F.lit(0))

    totals = totals.withColumn("_grp", F.shiftright("_blk", GROUP_BITS))
    groups = totals.groupBy(*parts, "_grp").agg(F.sum("_blk_rows").alias("_blk_rows"))
    total = [F.sum("_blk_rows").over(Window.partitionBy(*parts)).alias(total_col)] if total_col else []
    groups = groups.select(*parts, "_grp", before(parts, "_grp").alias("_grp_off"), *total)
    inside = totals.withColumn("_in", before([*parts, "_grp"], "_blk")).drop("_blk_rows")
    return inside.join(groups, [*parts, "_grp"]).withColumn("_blk_off", F.col("_in") + F.col("_grp_off")).drop("_in", "_grp", "_grp_off")


def number_by(
    df: DataFrame, partition_cols: Sequence[str], number: str, order_cols: Sequence[str | Column] = (),
    weight: str | None = None, pos_col: str = "pos", total_col: str | None = None,
) -> DataFrame:
    """``number_rows`` in the order of a whole number, then of ``order_cols``."""
    parts = list(partition_cols)
    size = F.col(weight) if weight else F.lit(1)
    blocked = df.withColumn("_blk", F.shiftright(F.col(number), BLOCK_BITS))
    totals = blocked.groupBy(*parts, "_blk").agg(F.sum(size).alias("_blk_rows"))
    return _placed(blocked, _offsets(totals, parts, total_col), parts, ["_blk"], [number, *order_cols], weight, pos_col)


def number_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    block_cols: Mapping[str, Column],
    weight: str | None = None,
    pos_col: str = "pos",
    total_col: str | None = None,
) -> DataFrame:
    """Adds ``pos_col``: the number of rows (or the total ``weight``) before each row.

    ``block_cols`` must be monotone in ``order_cols`` (ordering by the block
    columns and then by ``order_cols`` is the same as ordering by ``order_cols``).
    With a weight, a row of weight w stands for w consecutive positions starting
    at ``pos_col``.  ``total_col`` also adds the total number of rows (or weight)
    of the partition, taken from the same small table of block totals.
    """
    parts = list(partition_cols)
    blocks = list(block_cols)
    blocked = df.withColumns(dict(block_cols))
    size = F.col(weight) if weight else F.lit(1)
    totals = blocked.groupBy(*parts, *blocks).agg(F.sum(size).alias("_blk_rows"))
    before = Window.partitionBy(*parts).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_blk_rows").over(Window.partitionBy(*parts)).alias(total_col)] if total_col else []
    offsets = totals.select(
        *parts, *blocks, F.coalesce(F.sum("_blk_rows").over(before), F.lit(0)).alias("_blk_off"), *extra
    )
    return _placed(blocked, offsets, parts, blocks, order_cols, weight, pos_col)


def _placed(
    blocked: DataFrame, offsets: DataFrame, parts: list[str], blocks: list[str], order_cols: Sequence[str | Column],
    weight: str | None, pos_col: str,
) -> DataFrame:
    """Positions from the blocks' offsets and the order inside each block."""
    inside = Window.partitionBy(*parts, *blocks).orderBy(*order_cols)
    if weight:
        local = F.coalesce(F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    else:
        local = F.row_number().over(inside) - 1
    return (
        blocked.withColumn("_local", local)
        .join(offsets, parts + blocks)
        .withColumn(pos_col, (F.col("_local") + F.col("_blk_off")).cast("long"))
        .drop("_local", "_blk_off", *blocks)
    )
