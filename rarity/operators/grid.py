"""Grid approximation of distance-based outliers.

Each point falls into a square cell of side ``d / (2*sqrt(2))``.  For a cell, n3
and n7 count the points in the 3x3 and 7x7 blocks of cells centred on it.  Every
point of the 3x3 block is closer than d to every point of the cell, and every
point outside the 7x7 block is farther, so n3 <= ball_size <= n7.  A cell is
'sure' when n7 <= m (all its points are outliers), 'uncertain' when only
n3 <= m, otherwise 'inlier'.

All operators take a list of key columns that identify independent point sets
(a set, a job run, a set at one radius, ...); ``d`` and ``m`` are either one value
or a column that is constant per key and is then part of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarity.functions.grid import cell_index
from rarity.operators.params import param
from rarity.operators.topk import top_k

# Offsets (a, b) of the 7x7 block, with a flag for the inner 3x3 block.
_BLOCK7 = [(a, b, int(abs(a) <= 1 and abs(b) <= 1)) for a in range(-3, 4) for b in range(-3, 4)]


def assign_cells(points: DataFrame, d, x: str = "x", y: str = "y") -> DataFrame:
    """Adds the cell indices i and j (Python-style floor of the exact quotient)."""
    return points.withColumns({"i": cell_index(F.col(x), param(d)), "j": cell_index(F.col(y), param(d))})


def cell_counts(points: DataFrame, keys: Sequence[str], d, weight: str | None = None) -> DataFrame:
    """Size of every non-empty cell per key: keys, i, j, size (partial + final aggregation)."""
    size = F.sum(weight).cast("long") if weight else F.count("*")
    return assign_cells(points, d).groupBy(*keys, "i", "j").agg(size.alias("size"))


def cell_neighborhoods(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds n3 and n7 to every non-empty cell.

    Each cell sends its size to the 49 cells of its 7x7 block; one aggregation
    sums the contributions per target, and targets that are not cells are
    dropped.  No join and no driver-side dictionary.
    """
    offsets = F.explode(
        F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("in3")) for a, b, c in _BLOCK7])
    )
    sent = cells.select(*keys, "i", "j", "size", offsets.alias("o")).select(
        *keys,
        (F.col("i") + F.col("o.a")).alias("i"),
        (F.col("j") + F.col("o.b")).alias("j"),
        ((F.col("o.a") == 0) & (F.col("o.b") == 0)).alias("own"),
        F.col("o.in3").alias("in3"),
        "size",
    )
    return (
        sent.groupBy(*keys, "i", "j")
        .agg(
            F.sum(F.when(F.col("own"), F.col("size"))).alias("size"),
            F.sum(F.col("size") * F.col("in3")).alias("n3"),
            F.sum("size").alias("n7"),
        )
        .where(F.col("size").isNotNull())
    )


def classify_cells(neighborhoods: DataFrame, m) -> DataFrame:
    """Adds status: 'sure' when n7 <= m, else 'uncertain' when n3 <= m, else 'inlier'."""
    mm = param(m)
    status = F.when(F.col("n7") <= mm, "sure").when(F.col("n3") <= mm, "uncertain").otherwise("inlier")
    return neighborhoods.withColumn("status", status)


def cell_status(points: DataFrame, keys: Sequence[str], d, m, weight: str | None = None) -> DataFrame:
    """keys, i, j, size, n3, n7, status for every non-empty cell."""
    return classify_cells(cell_neighborhoods(cell_counts(points, keys, d, weight), keys), m)


def approx_outlier_counts(statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: n_points, cells, sure_outliers and uncertain_points (points, not cells)."""
    st = F.col("status")
    return statuses.groupBy(*keys).agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("n_points"),
        F.count("*").alias("cells"),
        F.coalesce(F.sum(F.when(st == "sure", F.col("size"))), F.lit(0)).alias("sure_outliers"),
        F.coalesce(F.sum(F.when(st == "uncertain", F.col("size"))), F.lit(0)).alias("uncertain_points"),
    )


def point_status(points: DataFrame, statuses: DataFrame, keys: Sequence[str], d) -> DataFrame:
    """Every point with its cell and the cell's status (and n3, n7)."""
    cells = statuses.select(*keys, "i", "j", "n3", "n7", "status")
    return assign_cells(points, d).join(cells, [*keys, "i", "j"])


def smallest_cells(cells: DataFrame, keys: Sequence[str], limit: int, per_key_limit: str | None = None) -> DataFrame:
    """The ``limit`` non-empty cells of smallest size per key, ties by (i, j); rank from 1."""
    return top_k(cells, keys, ["size", "i", "j"], limit, per_key_limit)
