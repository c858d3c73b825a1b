"""k-center clustering by farthest-first traversal and composable coresets.

Farthest-first starts at the point that comes first in a fixed order (smallest
id), then repeatedly adds the point whose squared distance to its nearest chosen
center is largest, ties to the first in that order, and stops after k centers or
when that distance is 0 (coincident points are never chosen twice).

Every point carries the squared distance to its nearest center so far.  A pass
shortlists the farthest points of each key, at most ``SHORTLIST_ROWS`` of them, and
chooses centers among these for as long as the best is farther out than every point
left off the list; distances only shrink, so no other point can come first.  Then the
new centers update all distances.  Keys that fit the list whole need one pass, others
at most one for each center, and no task ever holds more than a shortlist.

A coreset runs farthest-first inside each of ``groups`` groups of a key
(group = id mod groups) and keeps the union, at most k*groups points per key.
Farthest-first over the coreset gives the centers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarity.functions.numeric import squared_distance
from rarity.operators.joins import join_small
from rarity.operators.params import param
from rarity.session import materialize

# Most points of a key among which one task chooses centers at a time.
SHORTLIST_ROWS = 200_000


def _output_schema(points: DataFrame, keys: Sequence[str], order_cols: Sequence[str], x: str, y: str) -> T.StructType:
    by_name = {f.name: f for f in points.schema.fields}
    fields = [T.StructField(c, by_name[c].dataType, True) for c in keys]
    fields.append(T.StructField("rank", T.IntegerType(), False))
    for c in order_cols:
        if c not in keys and c not in (x, y):
            fields.append(T.StructField(c, by_name[c].dataType, True))
    fields += [T.StructField(x, T.DoubleType(), True), T.StructField(y, T.DoubleType(), True)]
    return T.StructType(fields)


def _choose(order: Sequence[str], x: str, y: str, out_cols: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Chooses centers from the shortlist of one key while they beat every point left off it (``_rest``)."""

    def run(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values(list(order), kind="mergesort", ignore_index=True)
        wanted, found, rest, more = points.loc[0, ["_k", "_found", "_rest", "_more"]]
        xs, ys, far = (points[c].to_numpy(dtype=np.float64) for c in (x, y, "_far"))
        chosen = []
        while found + len(chosen) < wanted:
            best = int(np.argmax(far))
            if not far[best] > rest:
                break
            chosen.append(best)
            dx, dy = xs - xs[best], ys - ys[best]
            far = np.minimum(far, dx * dx + dy * dy)
        ranks = np.arange(found + 1, found + len(chosen) + 1, dtype=np.int32)
        return points.iloc[chosen].assign(rank=ranks, _open=bool(more) and found + len(chosen) < wanted)[out_cols]

    return run


def _shortlist(rows: DataFrame, own: Sequence[str], max_rows: int) -> DataFrame:
    """The farthest points of each key, with ``_rest`` (largest distance left off) and ``_more`` (are any left off?).

    Points are counted by the magnitude of their distance, and whole magnitudes are
    listed from the top.  If the top one alone is too large, the list is the next center.
    """
    level = F.rint(F.log2("_far") * 8)
    carried = [*own, "_k", "_found"]
    levels = rows.groupBy("_key", level.alias("_level")).agg(
        F.count("*").alias("_n"), F.max("_far").alias("_top"),
        F.min(F.struct((-F.col("_far")).alias("_near"), *carried)).alias("_next"),
    )
    from_top = Window.partitionBy("_key").orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("_sum") <= max_rows
    limits = materialize(
        levels.withColumn("_sum", F.sum("_n").over(from_top)).groupBy("_key").agg(
            F.min(F.when(fits, F.col("_level"))).alias("_from"),
            F.coalesce(F.max(F.when(~fits, F.col("_top"))), F.lit(0.0)).alias("_rest"),
            F.min("_next").alias("_next"),
        )
    )
    listed = join_small(rows, limits.where("_from IS NOT NULL").drop("_next"), ["_key"]).where(level >= F.col("_from"))
    crowded = limits.where("_from IS NULL").select("_key", "_next.*").withColumns(
        {"_far": -F.col("_near"), "_rest": F.lit(0.0), "_more": F.lit(True)}
    )
    listed = listed.withColumn("_more", F.col("_rest") > 0)
    cols = ["_key.*", *carried, "_far", "_rest", "_more"]
    return listed.select(*cols).unionByName(crowded.select(*cols))


def farthest_first(
    points: DataFrame,
    keys: Sequence[str],
    k,
    order_cols: Sequence[str],
    x: str = "x",
    y: str = "y",
    max_group_rows: int = SHORTLIST_ROWS,
) -> DataFrame:
    """Farthest-first centers per key: keys, rank (from 1), the order columns, x, y.

    ``k`` is a number from 1 or the name of a column constant per key.  One task
    chooses among at most ``max_group_rows`` points of a key at a time; the result
    does not depend on it.  The centers are computed when this is called.
    """
    if not isinstance(k, str) and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not keys:
        one = points.withColumn("_one", F.lit(1))
        return farthest_first(one, ["_one"], k, order_cols, x, y, max_group_rows).drop("_one")
    schema = _output_schema(points, keys, order_cols, x, y)
    order = [c for c in order_cols if c not in keys]
    own = list(dict.fromkeys([*order, x, y]))
    # Structs of keys are equal also where a key is null.
    rows = points.select(
        F.struct(*keys).alias("_key"), *own, param(k).cast("int").alias("_k"), F.lit(0).alias("_found"),
        F.lit(float("inf")).alias("_far"),
    )
    with_open = T.StructType([*schema.fields, T.StructField("_open", T.BooleanType())])
    choose = _choose(order, x, y, with_open.fieldNames())
    passes = []
    while True:
        chosen = materialize(_shortlist(rows, own, max_group_rows).groupBy(*keys).applyInPandas(choose, with_open))
        passes.append(chosen.drop("_open"))
        unfinished = chosen.where("_open")
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, passes)
        new = unfinished.groupBy(F.struct(*keys).alias("_key")).agg(
            F.max("rank").alias("_found"), F.collect_list(F.struct(F.col(x).alias("cx"), F.col(y).alias("cy"))).alias("_new")
        )
        nearest = F.array_min(F.transform("_new", lambda c: squared_distance(F.col(x), F.col(y), c["cx"], c["cy"])))
        rows = materialize(
            join_small(rows.drop("_found"), new, ["_key"])
            .withColumn("_far", F.least("_far", nearest)).drop("_new")
            # A point where a center stands is never chosen.
            .where("_far > 0")
        )


def with_groups(points: DataFrame, id_col: str, groups) -> DataFrame:
    """Adds grp = id mod groups, non-negative."""
    return points.withColumn("grp", F.pmod(F.col(id_col), param(groups)).cast("int"))


def kcenter_coreset(
    points: DataFrame, keys: Sequence[str], k, groups, id_col: str, order_cols: Sequence[str] | None = None,
    max_group_rows: int = SHORTLIST_ROWS,
) -> DataFrame:
    """keys, grp, rank, order columns, x, y: farthest-first inside every (key, grp)."""
    order = list(order_cols or [id_col])
    return farthest_first(with_groups(points, id_col, groups), [*keys, "grp"], k, order, max_group_rows=max_group_rows)


def kcenter_centers(
    points: DataFrame, keys: Sequence[str], k, groups, id_col: str, order_cols: Sequence[str] | None = None,
    max_group_rows: int = SHORTLIST_ROWS,
) -> DataFrame:
    """keys, rank, order columns, x, y: farthest-first over the coreset of each key."""
    order = list(order_cols or [id_col])
    core = kcenter_coreset(points, keys, k, groups, id_col, order, max_group_rows)
    if isinstance(k, str) and k not in keys:
        kk = points.select(*keys, k).distinct()
        core = core.join(kk, list(keys))
    return farthest_first(core.drop("rank", "grp"), keys, k, order)


def nearest_center(points: DataFrame, centers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds center_rank (least squared distance, ties to the smallest rank) and distance.

    The centers of a key (at most k) travel as one array per key; that table is
    broadcast after its size is checked, so the points are normally not shuffled.
    """
    arrays = centers.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("rank"), F.col("x").alias("cx"), F.col("y").alias("cy"))).alias("_cs")
    )
    best = F.array_min(
        F.transform(
            "_cs",
            lambda c: F.struct(squared_distance(F.col("x"), F.col("y"), c["cx"], c["cy"]).alias("d2"), c["rank"].alias("r")),
        )
    )
    return (
        join_small(points, arrays, keys)
        .withColumn("_best", best)
        .withColumn("center_rank", F.col("_best.r"))
        .withColumn("distance", F.sqrt(F.col("_best.d2")))
        .drop("_cs", "_best")
    )


def kcenter_radius(nearest: DataFrame, centers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: centers (how many were found) and radius (largest nearest-center distance)."""
    counts = centers.groupBy(*keys).agg(F.count("*").cast("int").alias("centers"))
    radius = nearest.groupBy(*keys).agg(F.max("distance").alias("radius"))
    return counts.join(radius, list(keys))
