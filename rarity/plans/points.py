"""Reports over the typed point sets: quality, grid cells, exact and approximate outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.functions.numeric import normalized_zero
from rarity.operators import grid, neighbors
from rarity.operators.joins import join_small
from rarity.operators.radius import outlier_radii, reaches, with_frame
from rarity.operators.topk import top_k
from rarity.plans.common import LIMIT, M, D, outlier_counts, outlier_frame, table_points, write_table
from rarity.session import fresh_path, materialize
from rarity.sources import points as psrc
from rarity.sources.tables import read_table

KEYS = ["set_id"]
# Radii of the outlier sweep.
SWEEP_RADII = [2.5, 5.0, 10.0, 20.0, 40.0]
# One point in so many is to be an outlier.
OUTLIER_SHARES = [1000, 100, 20]


def validate_points(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Quarantine: point_id, set_id, reason for rows with null or non-finite coordinates.

    The quarantined rows are written to their own table (``out_path``, or a fresh
    folder below the shared folder) and returned from there.
    """
    quarantined = psrc.quarantined_points(read_table(spark, base, "points"))
    return write_table(quarantined, out_path or fresh_path(spark, "quarantined_points"))


def set_point_counts(spark: SparkSession, base: str) -> DataFrame:
    return psrc.set_point_counts(read_table(spark, base, "points"))


def set_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per set: rows, valid points, distinct locations, bounding box, capture time range."""
    pts = read_table(spark, base, "points")
    valid = F.coalesce(psrc.valid_point_condition(), F.lit(False))
    vx = F.when(valid, normalized_zero(F.col("x")))
    vy = F.when(valid, normalized_zero(F.col("y")))
    return pts.groupBy("set_id").agg(
        F.count("*").alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_points"),
        F.countDistinct(vx, vy).alias("distinct_locations"),
        F.min(vx).alias("min_x"),
        F.max(vx).alias("max_x"),
        F.min(vy).alias("min_y"),
        F.max(vy).alias("max_y"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
    )


def point_multiplicities(spark: SparkSession, base: str) -> DataFrame:
    """Copies of every distinct location per set."""
    return (
        neighbors.locations(table_points(spark, base), KEYS)
        .select("set_id", "x", "y", F.col("w").alias("copies"))
    )


def ball_sizes(spark: SparkSession, base: str) -> DataFrame:
    pts = table_points(spark, base)
    return neighbors.ball_sizes(pts, KEYS, D).select("point_id", "set_id", "x", "y", "ball_size")


def exact_outliers(spark: SparkSession, base: str) -> DataFrame:
    pts = table_points(spark, base)
    return neighbors.exact_outliers(pts, KEYS, D, M).select("point_id", "set_id", "x", "y", "ball_size")


def top_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Per set, the 10 exact outliers with the smallest balls, ties by point_id."""
    outs = neighbors.exact_outliers(table_points(spark, base), KEYS, D, M)
    return top_k(outs, KEYS, ["ball_size", "point_id"], LIMIT).select(
        "set_id", "rank", "point_id", "x", "y", "ball_size"
    )


def uncertain_point_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Every grid-uncertain point with its exact ball_size and verdict."""
    _, framed = outlier_frame(table_points(spark, base), KEYS, D, M)
    return framed.where(F.col("status") == "uncertain").select(
        "point_id", "set_id", "ball_size", (F.col("ball_size") <= M).alias("is_outlier")
    )


def outlier_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per set: grid sure and uncertain counts against the exact outliers."""
    _, framed = outlier_frame(table_points(spark, base), KEYS, D, M)
    st = F.col("status")
    out = F.col("ball_size") <= M
    return framed.groupBy(*KEYS).agg(
        F.count(F.when(st == "sure", 1)).alias("sure_outliers"),
        F.count(F.when(st == "uncertain", 1)).alias("uncertain_points"),
        F.count(F.when((st == "uncertain") & out, 1)).alias("uncertain_outliers"),
        F.count(F.when((st == "uncertain") & ~out, 1)).alias("uncertain_inliers"),
        F.count(F.when(out, 1)).alias("exact_outliers"),
    )


def outlier_summary(spark: SparkSession, base: str) -> DataFrame:
    return outlier_counts(table_points(spark, base), KEYS, D, M).select(
        "set_id", "n_points", "exact_outliers", "sure_outliers", "uncertain_points"
    )


def outlier_radius_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Per set and radius: exact, sure and uncertain counts at m = 5.

    The points are replicated once per radius and all radii run in one plan,
    keyed by (set_id, d), instead of one job per radius.
    """
    pts = table_points(spark, base).withColumn("d", F.explode(F.array(*[F.lit(r) for r in SWEEP_RADII])))
    return outlier_counts(pts, ["set_id", "d"], "d", M).select(
        "set_id", "d", "exact_outliers", "sure_outliers", "uncertain_points"
    )


def point_cells(spark: SparkSession, base: str) -> DataFrame:
    return grid.assign_cells(table_points(spark, base), D).select("point_id", "set_id", "x", "y", "i", "j")


def cell_counts(spark: SparkSession, base: str) -> DataFrame:
    return grid.cell_counts(table_points(spark, base), KEYS, D)


def cell_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    cells = grid.cell_counts(table_points(spark, base), KEYS, D)
    return grid.cell_neighborhoods(cells, KEYS).select("set_id", "i", "j", "size", "n3", "n7")


def cell_status(spark: SparkSession, base: str) -> DataFrame:
    return grid.cell_status(table_points(spark, base), KEYS, D, M).select(
        "set_id", "i", "j", "size", "n3", "n7", "status"
    )


def point_status(spark: SparkSession, base: str) -> DataFrame:
    pts = table_points(spark, base)
    cells = grid.cell_status(pts, KEYS, D, M)
    return grid.point_status(pts, cells, KEYS, D).select("point_id", "set_id", "i", "j", "status")


def approx_outlier_counts(spark: SparkSession, base: str) -> DataFrame:
    cells = grid.cell_status(table_points(spark, base), KEYS, D, M)
    return grid.approx_outlier_counts(cells, KEYS).select(
        "set_id", "n_points", "cells", "sure_outliers", "uncertain_points"
    )


def smallest_cells(spark: SparkSession, base: str) -> DataFrame:
    cells = grid.cell_counts(table_points(spark, base), KEYS, D)
    return grid.smallest_cells(cells, KEYS, LIMIT).select("set_id", "rank", "i", "j", "size")


def sure_outlier_points(spark: SparkSession, base: str) -> DataFrame:
    """Points the grid alone proves to be outliers, with the n7 of their cell."""
    pts = table_points(spark, base)
    cells = grid.cell_status(pts, KEYS, D, M)
    sure = cells.where(F.col("status") == "sure")
    return grid.point_status(pts, sure, KEYS, D).select(
        "point_id", "set_id", "x", "y", F.col("n7").alias("cell_n7")
    )


def choose_outlier_radius(spark: SparkSession, base: str) -> DataFrame:
    """Per set: the radius at which one point in 1,000, 100 or 20 is an exact outlier (m = 5)."""
    return outlier_radii(table_points(spark, base), KEYS, M, OUTLIER_SHARES).select(
        "set_id", "one_in", "n_points", "target", "d", "outliers"
    )


def outlier_isolation(spark: SparkSession, base: str) -> DataFrame:
    """Every exact outlier (d = 10, m = 5) with its nearest point that is none, however far away.

    Outliers of a set without other points have null nearest_id and distance.
    """
    pts = materialize(table_points(spark, base).withColumns({c: normalized_zero(F.col(c)) for c in ("x", "y")}))
    outliers = materialize(neighbors.exact_outliers(pts, KEYS, D, M).select("point_id", "set_id", "x", "y"))
    places = outliers.groupBy("set_id", "x", "y").agg(F.count("*").alias("w"))
    normal = pts.join(places, ["set_id", "x", "y"], "left_anti").groupBy("set_id", "x", "y").agg(
        F.count("*").alias("w"), F.min("point_id").alias("nearest_id")
    )
    frames = materialize(with_frame(neighbors.locations(pts, KEYS), KEYS).drop("n_points"))
    framed = materialize(join_small(normal, frames, KEYS))
    probes = join_small(places, frames, KEYS).withColumn("start", F.lit(0))
    found = reaches(probes, framed, KEYS, 0, "nearest_id").select("set_id", "x", "y", "nearest_id", F.col("reach").alias("distance"))
    return outliers.join(found, ["set_id", "x", "y"], "left").select("point_id", "set_id", "nearest_id", "distance")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# reports above return.  ``VALID_POINTS`` and ``CELLS`` are the shared parts.
VALID_POINTS_SQL = """
SELECT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)
"""

# Cell index: floor of the exact quotient, via the exact remainder.
_CELL_INDEX = """
CAST(round(({c} - {c} % (10.0 / (2 * sqrt(2)))) / (10.0 / (2 * sqrt(2)))) AS BIGINT)
  - CASE WHEN {c} % (10.0 / (2 * sqrt(2))) < 0 THEN 1 ELSE 0 END
"""

POINT_CELLS_SQL = f"""
SELECT point_id, set_id, x, y, {_CELL_INDEX.format(c='x')} AS i, {_CELL_INDEX.format(c='y')} AS j
FROM ({VALID_POINTS_SQL}) v
"""

CELL_COUNTS_SQL = f"""
SELECT set_id, i, j, count(*)::BIGINT AS size FROM ({POINT_CELLS_SQL}) c GROUP BY set_id, i, j
"""

CELL_NEIGHBORHOODS_SQL = f"""
WITH cells AS ({CELL_COUNTS_SQL})
SELECT a.set_id, a.i, a.j, a.size,
       sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END)::BIGINT AS n3,
       sum(b.size)::BIGINT AS n7
FROM cells a JOIN cells b
  ON a.set_id = b.set_id AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
GROUP BY a.set_id, a.i, a.j, a.size
"""

CELL_STATUS_SQL = f"""
SELECT *, CASE WHEN n7 <= 5 THEN 'sure' WHEN n3 <= 5 THEN 'uncertain' ELSE 'inlier' END AS status
FROM ({CELL_NEIGHBORHOODS_SQL}) n
"""

POINT_STATUS_SQL = f"""
SELECT p.point_id, p.set_id, p.i, p.j, s.status
FROM ({POINT_CELLS_SQL}) p JOIN ({CELL_STATUS_SQL}) s USING (set_id, i, j)
"""

APPROX_OUTLIER_COUNTS_SQL = f"""
SELECT set_id, sum(size)::BIGINT AS n_points, count(*)::BIGINT AS cells,
       coalesce(sum(CASE WHEN status = 'sure' THEN size END), 0)::BIGINT AS sure_outliers,
       coalesce(sum(CASE WHEN status = 'uncertain' THEN size END), 0)::BIGINT AS uncertain_points
FROM ({CELL_STATUS_SQL}) s GROUP BY set_id
"""

SMALLEST_CELLS_SQL = f"""
SELECT set_id, rank::INTEGER AS rank, i, j, size FROM (
  SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY size, i, j) AS rank FROM ({CELL_COUNTS_SQL}) c
) WHERE rank <= 10
"""

SURE_OUTLIER_POINTS_SQL = f"""
SELECT p.point_id, p.set_id, p.x, p.y, s.n7 AS cell_n7
FROM ({POINT_CELLS_SQL}) p JOIN ({CELL_STATUS_SQL}) s USING (set_id, i, j) WHERE s.status = 'sure'
"""

BALL_SIZES_SQL = f"""
WITH v AS ({VALID_POINTS_SQL})
SELECT a.point_id, a.set_id, a.x, a.y, count(*)::BIGINT AS ball_size
FROM v a JOIN v b
  ON a.set_id = b.set_id AND b.x > a.x - 10 AND b.x < a.x + 10
 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 10
GROUP BY a.point_id, a.set_id, a.x, a.y
"""

EXACT_OUTLIERS_SQL = f"SELECT * FROM ({BALL_SIZES_SQL}) b WHERE ball_size <= 5"

TOP_OUTLIERS_SQL = f"""
SELECT set_id, rank::INTEGER AS rank, point_id, x, y, ball_size FROM (
  SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY ball_size, point_id) AS rank
  FROM ({EXACT_OUTLIERS_SQL}) e
) WHERE rank <= 10
"""

UNCERTAIN_POINT_RESOLUTION_SQL = f"""
SELECT s.point_id, s.set_id, b.ball_size, b.ball_size <= 5 AS is_outlier
FROM ({POINT_STATUS_SQL}) s JOIN ({BALL_SIZES_SQL}) b USING (point_id) WHERE s.status = 'uncertain'
"""

OUTLIER_AGREEMENT_SQL = f"""
SELECT s.set_id,
       count(*) FILTER (WHERE status = 'sure')::BIGINT AS sure_outliers,
       count(*) FILTER (WHERE status = 'uncertain')::BIGINT AS uncertain_points,
       count(*) FILTER (WHERE status = 'uncertain' AND ball_size <= 5)::BIGINT AS uncertain_outliers,
       count(*) FILTER (WHERE status = 'uncertain' AND ball_size > 5)::BIGINT AS uncertain_inliers,
       count(*) FILTER (WHERE ball_size <= 5)::BIGINT AS exact_outliers
FROM ({POINT_STATUS_SQL}) s JOIN ({BALL_SIZES_SQL}) b USING (point_id) GROUP BY s.set_id
"""

OUTLIER_SUMMARY_SQL = f"""
SELECT a.set_id, a.n_points, coalesce(e.exact_outliers, 0)::BIGINT AS exact_outliers, a.sure_outliers,
       a.uncertain_points
FROM ({APPROX_OUTLIER_COUNTS_SQL}) a
LEFT JOIN (SELECT set_id, count(*) AS exact_outliers FROM ({EXACT_OUTLIERS_SQL}) x GROUP BY set_id) e USING (set_id)
"""

SET_POINT_COUNTS_SQL = """
SELECT set_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE isfinite(x) AND isfinite(y))::BIGINT AS n_points,
       (count(*) - count(*) FILTER (WHERE isfinite(x) AND isfinite(y)))::BIGINT AS quarantined
FROM points GROUP BY set_id
"""

VALIDATE_POINTS_SQL = """
SELECT point_id, set_id, CASE WHEN x IS NULL OR y IS NULL THEN 'null' ELSE 'non_finite' END AS reason
FROM points WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)
"""

POINT_MULTIPLICITIES_SQL = f"""
SELECT set_id, x + 0.0 AS x, y + 0.0 AS y, count(*)::BIGINT AS copies
FROM ({VALID_POINTS_SQL}) v GROUP BY set_id, x + 0.0, y + 0.0
"""

SET_QUALITY_SUMMARY_SQL = """
SELECT set_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE isfinite(x) AND isfinite(y))::BIGINT AS valid_points,
       count(DISTINCT CASE WHEN isfinite(x) AND isfinite(y) THEN (x + 0.0, y + 0.0) END)::BIGINT AS distinct_locations,
       min(x) FILTER (WHERE isfinite(x) AND isfinite(y)) AS min_x, max(x) FILTER (WHERE isfinite(x) AND isfinite(y)) AS max_x,
       min(y) FILTER (WHERE isfinite(x) AND isfinite(y)) AS min_y, max(y) FILTER (WHERE isfinite(x) AND isfinite(y)) AS max_y,
       min(captured_at) AS first_captured, max(captured_at) AS last_captured
FROM points GROUP BY set_id
"""

_SWEEP_CELL = """
CAST(round(({c} - {c} % (d / (2 * sqrt(2)))) / (d / (2 * sqrt(2)))) AS BIGINT)
  - CASE WHEN {c} % (d / (2 * sqrt(2))) < 0 THEN 1 ELSE 0 END
"""

OUTLIER_RADIUS_SWEEP_SQL = f"""
WITH v AS (
  SELECT p.*, r.d FROM ({VALID_POINTS_SQL}) p
  CROSS JOIN (VALUES (2.5::DOUBLE), (5.0::DOUBLE), (10.0::DOUBLE), (20.0::DOUBLE), (40.0::DOUBLE)) r(d)
),
cells AS (
  SELECT set_id, d, {_SWEEP_CELL.format(c='x')} AS i, {_SWEEP_CELL.format(c='y')} AS j, count(*) AS size
  FROM v GROUP BY ALL
),
st AS (
  SELECT a.set_id, a.d, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3, sum(b.size) AS n7
  FROM cells a JOIN cells b ON a.set_id = b.set_id AND a.d = b.d
   AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
  GROUP BY a.set_id, a.d, a.i, a.j, a.size
),
g AS (
  SELECT set_id, d, coalesce(sum(size) FILTER (WHERE n7 <= 5), 0)::BIGINT AS sure_outliers,
         coalesce(sum(size) FILTER (WHERE n7 > 5 AND n3 <= 5), 0)::BIGINT AS uncertain_points
  FROM st GROUP BY set_id, d
),
e AS (
  SELECT set_id, d, count(*) FILTER (WHERE ball <= 5)::BIGINT AS exact_outliers FROM (
    SELECT a.set_id, a.d, a.point_id, count(*) AS ball FROM v a JOIN v b
      ON a.set_id = b.set_id AND a.d = b.d AND b.x > a.x - a.d AND b.x < a.x + a.d
     AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < a.d
    GROUP BY a.set_id, a.d, a.point_id
  ) GROUP BY set_id, d
)
SELECT g.set_id, g.d, e.exact_outliers, g.sure_outliers, g.uncertain_points FROM g JOIN e USING (set_id, d)
"""

# A point's reach is the distance of its sixth closest point, itself included.
CHOOSE_OUTLIER_RADIUS_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}),
near AS (
  SELECT a.set_id, a.point_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist,
         row_number() OVER (PARTITION BY a.set_id, a.point_id ORDER BY (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS place
  FROM v a JOIN v b USING (set_id)
),
reach AS (SELECT set_id, dist, row_number() OVER (PARTITION BY set_id ORDER BY dist DESC) AS r FROM near WHERE place = 6),
n AS (SELECT set_id, count(*) AS n_points FROM v GROUP BY set_id),
t AS (SELECT set_id, n_points, one_in, (n_points + one_in - 1) // one_in AS target FROM n CROSS JOIN (VALUES (1000), (100), (20)) s(one_in)),
d AS (SELECT t.*, reach.dist AS d FROM t LEFT JOIN reach ON reach.set_id = t.set_id AND reach.r = t.target)
SELECT set_id, one_in, n_points, target::BIGINT AS target, d,
       CASE WHEN d IS NULL THEN n_points ELSE (SELECT count(*) FROM reach WHERE reach.set_id = d.set_id AND reach.dist >= d.d) END AS outliers
FROM d
"""

OUTLIER_ISOLATION_SQL = f"""
WITH v AS ({VALID_POINTS_SQL}), o AS ({EXACT_OUTLIERS_SQL}),
normal AS (SELECT * FROM v WHERE point_id NOT IN (SELECT point_id FROM o)),
near AS (
  SELECT o.point_id, n.point_id AS nearest_id, (o.x - n.x) * (o.x - n.x) + (o.y - n.y) * (o.y - n.y) AS away
  FROM o JOIN normal n USING (set_id)
  QUALIFY row_number() OVER (PARTITION BY o.point_id ORDER BY away, n.point_id) = 1
)
SELECT o.point_id, o.set_id, near.nearest_id, sqrt(near.away) AS distance FROM o LEFT JOIN near USING (point_id)
"""
