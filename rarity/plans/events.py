"""Outliers, clusters and frequent items of the event log, read as points and as items.

Events become points (value, hours since 2024-01-01) in one set, and items
(value buckets of width 10) numbered by (event_id, item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.functions.numeric import is_finite, normalized_zero
from rarity.operators import frequent as fq
from rarity.operators import grid, kcenter, neighbors
from rarity.plans.clusters import farthest_first_cte, radius_outliers
from rarity.plans.common import M, D
from rarity.sources.events import event_items, event_points
from rarity.session import materialize
from rarity.sources.tables import read_table

KEYS = ["stream"]
ORDER = ["event_id", "x", "y"]
K, GROUPS = 8, 4
AUTO_K = [8, 50]
AUTO_M = 20
PHI, EPS, DELTA, SEED = 0.06, 0.03, 0.1, 42


def _points(spark: SparkSession, base: str) -> DataFrame:
    return event_points(read_table(spark, base, "events")).withColumn("stream", F.lit(0))


def event_outlier_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many events are surely, or possibly, isolated in (value, time), d = 10, m = 5."""
    cells = grid.cell_status(_points(spark, base), KEYS, D, M)
    return grid.approx_outlier_counts(cells, []).select("n_points", "cells", "sure_outliers", "uncertain_points")


def event_exact_outliers(spark: SparkSession, base: str) -> DataFrame:
    """n_points, exact (10, 5)-outliers and the sum of all ball sizes (ordered close pairs)."""
    locs = materialize(neighbors.locations(_points(spark, base), KEYS))
    balls = neighbors.all_balls(locs, KEYS, D)
    return balls.agg(
        F.coalesce(F.sum("w"), F.lit(0)).alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("ball") <= M, F.col("w"))), F.lit(0)).cast("long").alias("exact_outliers"),
        F.coalesce(F.sum(F.col("ball") * F.col("w")), F.lit(0)).cast("long").alias("ball_size_sum"),
    )


def event_kcenter_centers(spark: SparkSession, base: str) -> DataFrame:
    centers = kcenter.kcenter_centers(_points(spark, base), KEYS, K, GROUPS, "event_id", ORDER)
    return centers.select("rank", "event_id", "x", "y")


def event_auto_radius_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Per k in (8, 50): coreset radius (groups = 4) and grid counts at d = radius, m = 20."""
    pts = _points(spark, base).withColumn("k", F.explode(F.array(*[F.lit(k) for k in AUTO_K])))
    out = radius_outliers(pts, ["stream", "k"], "k", GROUPS, AUTO_M, "event_id", ORDER)
    # Without events there is no radius, but still a row.
    every = spark.createDataFrame([(k,) for k in AUTO_K], "k int")
    return every.join(out.drop("stream"), "k", "left").select("k", "radius", "sure_outliers", "uncertain_points")


def event_frequent_items_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact, reservoir and sticky frequent value buckets over the first 4/5 of the events."""
    items = event_items(read_table(spark, base, "events"), total_col="V").withColumn("stream", F.lit(0))
    sized = items.withColumn("n", F.floor(F.col("V") * 4 / 5).cast("long"))
    pre = fq.prefix(fq.with_params(sized, phi=PHI, eps=EPS, delta=DELTA, seed=F.lit(SEED).cast("long")), weighted=True)
    report = fq.frequent_items_report(pre, KEYS, weighted=True)
    return report.select("method", "structure_size", "n_reported", "item", "flag")


def lineitem_point_multiplicities(spark: SparkSession, base: str) -> DataFrame:
    """Copies of each distinct (quantity, discount) pair of line items, read as points."""
    li = read_table(spark, base, "lineitem").select(
        F.col("l_quantity").cast("double").alias("x"), F.col("l_discount").cast("double").alias("y")
    )
    pts = li.where(is_finite(F.col("x")) & is_finite(F.col("y")))
    return (
        pts.select(normalized_zero(F.col("x")).alias("x"), normalized_zero(F.col("y")).alias("y"))
        .groupBy("x", "y")
        .agg(F.count("*").alias("copies"))
    )


# Reference SQL (DuckDB, tables as views under their names) for the reports above.
_EVENT_POINTS_SQL = """
SELECT event_id, value AS x,
       date_diff('microsecond', TIMESTAMP '2024-01-01 00:00:00', ts) / 3.6e9 AS y
FROM events WHERE ts IS NOT NULL AND isfinite(value)
"""

_EV_CELL = """
CAST(round(({c} - {c} % (10.0 / (2 * sqrt(2)))) / (10.0 / (2 * sqrt(2)))) AS BIGINT)
  - CASE WHEN {c} % (10.0 / (2 * sqrt(2))) < 0 THEN 1 ELSE 0 END
"""

EVENT_OUTLIER_COUNTS_SQL = f"""
WITH cells AS (
  SELECT {_EV_CELL.format(c='x')} AS i, {_EV_CELL.format(c='y')} AS j, count(*) AS size
  FROM ({_EVENT_POINTS_SQL}) p GROUP BY ALL
),
st AS (
  SELECT a.i, a.j, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3,
         sum(b.size) AS n7
  FROM cells a JOIN cells b ON b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
  GROUP BY a.i, a.j, a.size
)
SELECT sum(size)::BIGINT AS n_points, count(*)::BIGINT AS cells,
       coalesce(sum(size) FILTER (WHERE n7 <= 5), 0)::BIGINT AS sure_outliers,
       coalesce(sum(size) FILTER (WHERE n7 > 5 AND n3 <= 5), 0)::BIGINT AS uncertain_points
FROM st
"""

EVENT_EXACT_OUTLIERS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({_EVENT_POINTS_SQL}) e),
b AS (
  SELECT a.rid, count(*) AS ball FROM p a JOIN p q ON q.x > a.x - 10 AND q.x < a.x + 10
   AND sqrt((a.x - q.x) * (a.x - q.x) + (a.y - q.y) * (a.y - q.y)) < 10
  GROUP BY a.rid
)
SELECT count(*)::BIGINT AS n_points, count(*) FILTER (WHERE ball <= 5)::BIGINT AS exact_outliers,
       sum(ball)::BIGINT AS ball_size_sum
FROM b
"""

LINEITEM_POINT_MULTIPLICITIES_SQL = """
SELECT l_quantity::DOUBLE + 0.0 AS x, l_discount::DOUBLE + 0.0 AS y, count(*)::BIGINT AS copies
FROM lineitem WHERE isfinite(l_quantity::DOUBLE) AND isfinite(l_discount::DOUBLE)
GROUP BY 1, 2
"""

_EVENTS = """
SELECT 0 AS stream, event_id, value AS x,
       date_diff('microsecond', TIMESTAMP '2024-01-01 00:00:00', ts) / 3.6e9 AS y
FROM events WHERE ts IS NOT NULL AND isfinite(value)
"""
_EVENTS_GROUPED = f"SELECT *, ((event_id % {GROUPS}) + {GROUPS}) % {GROUPS} AS grp FROM ({_EVENTS}) e"
_EVENT_ORDER = ("event_id", "x", "y")

EVENT_KCENTER_CENTERS_SQL = (
    "WITH RECURSIVE " + farthest_first_cte("core", _EVENTS_GROUPED, ["stream", "grp"], K, _EVENT_ORDER) + ", "
    + farthest_first_cte("cen", "SELECT stream, event_id, x, y FROM core_rows", ["stream"], K, _EVENT_ORDER)
    + "SELECT rank, event_id, x, y FROM cen_rows"
)
