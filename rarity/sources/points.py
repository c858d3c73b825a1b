"""Typed point tables: the valid points every point job uses, and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarity.functions.numeric import is_finite


def valid_point_condition(x: str = "x", y: str = "y"):
    return is_finite(F.col(x)) & is_finite(F.col(y))


def valid_points(points: DataFrame) -> DataFrame:
    """Rows whose x and y are both non-null and finite; coincident rows stay separate."""
    return points.where(valid_point_condition())


def quarantined_points(points: DataFrame) -> DataFrame:
    """One row per unusable point: reason 'null' when x or y is null, else 'non_finite'."""
    reason = F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("null")).otherwise(F.lit("non_finite"))
    return points.where(~F.coalesce(valid_point_condition(), F.lit(False))).select(
        "point_id", "set_id", reason.alias("reason")
    )


def set_point_counts(points: DataFrame) -> DataFrame:
    """Per set: all rows, valid points and quarantined rows (one pass, map-side combined)."""
    valid = F.coalesce(valid_point_condition(), F.lit(False))
    return (
        points.groupBy("set_id")
        .agg(F.count("*").alias("rows"), F.count(F.when(valid, 1)).alias("n_points"))
        .withColumn("quarantined", F.col("rows") - F.col("n_points"))
    )
