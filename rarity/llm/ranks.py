"""Global row numbers without sending all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarity.session import shared_dir

# monotonically_increasing_id() keeps the position inside a partition in its low 33 bits.
POSITION_BITS = 33


def with_row_number(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: 0-based, gapless row numbers in the given order.

    Rows are range-partitioned and sorted, so each partition holds one stretch of
    the order; a row's number is its position in the partition plus the sizes of
    the partitions before it.  Only those sizes (one row per partition) meet in
    one task.  Rows that tie in ``order`` are told apart by their place in the
    input, so a value that many rows share is still spread over partitions.  The
    numbered rows are checkpointed: a lost executor cannot renumber them.
    """
    shared_dir(rows.sparkSession)
    keys = [f"_{name}_key{i}" for i in range(len(order))]
    place, task = f"_{name}_place", f"_{name}_task"
    placed = (
        rows.withColumns(dict(zip(keys, order)) | {place: F.monotonically_increasing_id()})
        .repartitionByRange(*keys, place)
        .sortWithinPartitions(*keys, place)
        .drop(*keys)
        .withColumns({task: F.spark_partition_id(), place: F.monotonically_increasing_id()})
        .checkpoint()
    )
    before = Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(task).agg(F.count("*").alias("_size"))
    starts = sizes.select(task, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    position = F.col(place).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (
        placed.join(F.broadcast(starts), task)
        .withColumn(name, F.col("_start") + position)
        .drop(place, task, "_start")
    )
