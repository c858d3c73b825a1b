"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarity.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, itself included) for every linked node.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node in its neighbourhood.
    Paths shrink geometrically, and the number of links never grows.  A node that
    many others link to costs one aggregate, not a group in memory.  Each step is
    checkpointed, so the plan stays short and lost executors cost one step.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = _relink(both, larger=True).checkpoint()
        pairs = _relink(pairs, larger=False).checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Now every pair links a node to the smallest of its component.
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _relink(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger neighbours, or its smaller ones and itself, to the smallest of them and it."""
    smallest = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    # The key is wrapped so that both sides are shuffled and adaptive execution can split a hot node.  The hint
    # keeps the links out of the driver, where a broadcast would gather them.
    moved = (pairs.where("v > u") if larger else pairs).withColumn("key", F.struct("u")).join(
        smallest.select(F.struct("u").alias("key"), "least").hint("merge"), "key"
    ).select(F.col("v").alias("u"), F.col("least").alias("v"))
    if not larger:
        moved = moved.unionByName(smallest.select("u", F.col("least").alias("v")))
    return moved.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()
