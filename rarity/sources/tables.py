"""Catalog access: every table is one Parquet dataset below a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads ``<base>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))
