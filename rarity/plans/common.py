"""Shared inputs and the outlier frame used by several point reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.operators import grid, neighbors
from rarity.operators.params import param
from rarity.session import materialize
from rarity.sources.points import valid_points
from rarity.sources.tables import read_table

# Standard report parameters: neighbourhood radius, outlier threshold, list length.
D = 10.0
M = 5
LIMIT = 10


def table_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid points of the table-backed sets: point_id, set_id, x, y."""
    return valid_points(read_table(spark, base, "points")).select("point_id", "set_id", "x", "y")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet (replacing the folder) and returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def outlier_frame(points: DataFrame, keys: Sequence[str], d, m) -> tuple[DataFrame, DataFrame]:
    """Grid statuses and exact balls for one family of point sets.

    Returns (cells, points) where cells has keys, i, j, size, n3, n7, status and
    points has every input column plus i, j, n3, n7, status and ball_size.
    ball_size is filled for every point that can be an outlier (its safe 3x3
    block holds at most m points) and for every uncertain point; it is null
    only for points that are provably inliers.  Both frames are lazy.
    """
    cells = materialize(grid.cell_status(points, keys, d, m))
    located = grid.point_status(points, cells, keys, d)
    locs = materialize(neighbors.locations(points, keys))
    uncertain = (
        neighbors.locations(located.where(F.col("status") == "uncertain"), keys).select(*keys, "x", "y", "w")
    )
    probe = neighbors.candidate_locations(locs, keys, d, m).unionByName(uncertain).dropDuplicates([*keys, "x", "y"])
    balls = neighbors.location_balls(probe, locs, keys, d, neighbors.CANDIDATE_CELL)
    keyed = located.withColumns({"_lx": F.when(F.col("x") == 0.0, 0.0).otherwise(F.col("x")),
                                 "_ly": F.when(F.col("y") == 0.0, 0.0).otherwise(F.col("y"))})
    b = balls.select(*keys, F.col("x").alias("_lx"), F.col("y").alias("_ly"), F.col("ball").alias("ball_size"))
    framed = keyed.join(b, [*keys, "_lx", "_ly"], "left").drop("_lx", "_ly")
    return cells, framed


def outlier_counts(points: DataFrame, keys: Sequence[str], d, m) -> DataFrame:
    """Per key: n_points, exact_outliers, sure_outliers, uncertain_points, cells."""
    approx = grid.approx_outlier_counts(grid.cell_status(points, keys, d, m), keys)
    exact = neighbors.exact_outlier_count(materialize(points.select(*keys, "x", "y")), keys, d, m)
    return approx.join(exact, list(keys), "left").withColumn(
        "exact_outliers", F.coalesce(F.col("exact_outliers"), F.lit(0)).cast("long")
    )
