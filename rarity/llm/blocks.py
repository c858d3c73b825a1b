"""Comparing the rows of a group with one another, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["cell_key", "cell_low", "cell_high"]


def deal_cells(rows: DataFrame, key: Column, row_id: str, blocks: Column) -> DataFrame:
    """Deals the rows of each group into cells, so that every two rows meet in one cell.

    A group is cut into ``blocks`` blocks by a hash of the row's id.  Cell (low, high)
    holds two blocks, and cell (low, low) one, so a task never holds more than two
    blocks of a group, however large it is; groups of one block are moved once.
    Adds the ``CELL`` columns and ``block``; rows of a cell come one after another.
    """
    mine = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    return (
        rows.withColumns({"cell_key": key, "block": mine, "_other": F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))})
        .withColumns({"cell_low": F.least("block", "_other"), "cell_high": F.greatest("block", "_other")})
        .drop("_other")
        .repartition(*CELL)
        .sortWithinPartitions(*CELL, "block", row_id)
    )


def cells(batches: Iterator[pa.RecordBatch], key: Sequence[str] = CELL) -> Iterator[pa.RecordBatch]:
    """The rows of each cell (or of each value of another ``key``) as one batch, from sorted input."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in key])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            now = tuple(keys[:, start])
            if waiting and now != last:
                yield _joined(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
            last = now
    if waiting:
        yield _joined(waiting)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def smallest_linked(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean link matrix, the first row of each row's component."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label, len(links)).min(axis=1))
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new
