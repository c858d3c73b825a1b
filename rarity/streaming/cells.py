"""Grid cell counts and approximate outlier counts kept current over a stream of points.

Every batch counts its own points and adds them to the cell table of the batch
before, so its work follows its points and the non-empty cells, and any order or
batching of the points gives the same counts.  A batch that is replayed after a
restart builds on the same table again and neither loses nor double counts a point.
The per-set sure and uncertain counts are recomputed from the new table (a cell's
status depends on its neighbours, which may have changed in that batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarity.operators import grid
from rarity.sources.points import valid_points
from rarity.streaming.storage import latest_batch, write_batch

KEYS = ["set_id"]


def add_cells(points: DataFrame, cells_root: str, batch_id: int, d) -> DataFrame:
    """set_id, i, j and size over the valid points of this batch and all before it."""
    new = grid.cell_counts(valid_points(points), KEYS, d)
    before = latest_batch(points.sparkSession, cells_root, batch_id)
    if before is None:
        return new
    both = new.unionByName(points.sparkSession.read.schema(new.schema).parquet(before))
    return both.groupBy(*KEYS, "i", "j").agg(F.sum("size").alias("size"))


def start_cell_stream(
    points_stream: DataFrame,
    cells_root: str,
    checkpoint: str,
    d,
    m=None,
    counts_root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the job; every batch writes the cell table and, with ``m``, the per-set counts."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(add_cells(batch, cells_root, batch_id, d), cells_root, batch_id)
        if m is not None and counts_root is not None:
            cells = batch.sparkSession.read.parquet(f"{cells_root}/batch={batch_id:012d}")
            status = grid.classify_cells(grid.cell_neighborhoods(cells, KEYS), m)
            write_batch(grid.approx_outlier_counts(status, KEYS), counts_root, batch_id)

    writer = points_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
