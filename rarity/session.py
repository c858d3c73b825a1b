"""Session-level helpers: where jobs may write shared intermediate data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, staged tables and streaming checkpoints go here, so that they
    survive the loss of an executor.  On a local master with no setting, a fresh
    temporary folder is created and registered; on a cluster the setting is
    required, because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    path = tempfile.mkdtemp(prefix="rarity-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage.

    Used for intermediates that several branches of a plan read (a prefix, a cell
    table, a set of centers): without it each branch would replay the scans and
    shuffles behind it.  The rows are held while a reliable checkpoint is written
    to the shared folder, so they are computed once and survive executor loss.
    """
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint()
    held.unpersist()
    return out
