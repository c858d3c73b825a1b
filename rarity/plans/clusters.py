"""k-center reports over the typed point sets, and grid outliers at the k-center radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.operators import grid, kcenter
from rarity.plans.common import M, table_points
from rarity.session import materialize

KEYS = ["set_id"]
K = 8
GROUPS = 4
SWEEP_K = [2, 4, 8, 16, 32]
SWEEP_GROUPS = [1, 2, 4, 8, 16]
AUTO_K = 50
AUTO_M = 20


def farthest_first_centers(spark: SparkSession, base: str) -> DataFrame:
    """Per set, 8 centers by farthest-first over all its valid points."""
    return kcenter.farthest_first(table_points(spark, base), KEYS, K, ["point_id"]).select(
        "set_id", "rank", "point_id", "x", "y"
    )


def kcenter_coreset(spark: SparkSession, base: str) -> DataFrame:
    return kcenter.kcenter_coreset(table_points(spark, base), KEYS, K, GROUPS, "point_id").select(
        "set_id", "grp", "rank", "point_id", "x", "y"
    )


def kcenter_centers(spark: SparkSession, base: str) -> DataFrame:
    return kcenter.kcenter_centers(table_points(spark, base), KEYS, K, GROUPS, "point_id").select(
        "set_id", "rank", "point_id", "x", "y"
    )


def _nearest(spark: SparkSession, base: str):
    pts = table_points(spark, base)
    centers = kcenter.kcenter_centers(pts, KEYS, K, GROUPS, "point_id")
    return kcenter.nearest_center(pts, centers, KEYS), centers


def nearest_center(spark: SparkSession, base: str) -> DataFrame:
    near, _ = _nearest(spark, base)
    return near.select("point_id", "set_id", "center_rank", "distance")


def kcenter_radius(spark: SparkSession, base: str) -> DataFrame:
    near, centers = _nearest(spark, base)
    return kcenter.kcenter_radius(near, centers, KEYS).select("set_id", "centers", "radius")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per set and center: the center's point, its cluster size and largest distance."""
    near, centers = _nearest(spark, base)
    sizes = near.groupBy("set_id", "center_rank").agg(
        F.count("*").alias("points"), F.max("distance").alias("max_distance")
    )
    c = centers.select("set_id", F.col("rank").alias("center_rank"), "point_id")
    return c.join(sizes, ["set_id", "center_rank"]).select(
        "set_id", "center_rank", "point_id", "points", "max_distance"
    )


def kcenter_radius_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Per set, the coreset radius for k in 2..32 (groups = 4), all k in one plan.

    Farthest-first is greedy, so the first k picks of a run with the largest k
    are exactly the picks with k: one coreset serves every k of the sweep.
    """
    pts = table_points(spark, base)
    core = kcenter.kcenter_coreset(pts, KEYS, max(SWEEP_K), GROUPS, "point_id")
    per_k = core.withColumn("k", F.explode(F.array(*[F.lit(k) for k in SWEEP_K]))).where(F.col("rank") <= F.col("k"))
    centers = kcenter.farthest_first(per_k.drop("rank", "grp"), ["set_id", "k"], "k", ["point_id"])
    swept = pts.withColumn("k", F.explode(F.array(*[F.lit(k) for k in SWEEP_K])))
    near = kcenter.nearest_center(swept, centers, ["set_id", "k"])
    return kcenter.kcenter_radius(near, centers, ["set_id", "k"]).select(
        "set_id", F.col("k").cast("int").alias("k"), "centers", "radius"
    )


def kcenter_groups_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Per set, the radius for groups in 1..16 with k = 8, all in one plan."""
    pts = table_points(spark, base).withColumn(
        "n_groups", F.explode(F.array(*[F.lit(g) for g in SWEEP_GROUPS]))
    )
    keys = ["set_id", "n_groups"]
    centers = kcenter.kcenter_centers(pts, keys, K, "n_groups", "point_id")
    near = kcenter.nearest_center(pts, centers, keys)
    return kcenter.kcenter_radius(near, centers, keys).select(
        "set_id", F.col("n_groups").cast("int").alias("n_groups"), "centers", "radius"
    )


def radius_outliers(points: DataFrame, keys, k, groups, m, id_col: str, order_cols=None) -> DataFrame:
    """Per key: n_points, radius (coreset k-center) and the grid counts at d = radius.

    Keys whose radius is 0 (every point is a center) keep null counts: a grid of
    side 0 is undefined.  The radius is a per-key column, so every key gets its
    own grid in the same plan.
    """
    centers = materialize(kcenter.kcenter_centers(points, keys, k, groups, id_col, order_cols))
    near = kcenter.nearest_center(points, centers, keys)
    radius = materialize(kcenter.kcenter_radius(near, centers, keys))
    n_points = points.groupBy(*keys).agg(F.count("*").alias("n_points"))
    at = points.join(radius.where(F.col("radius") > 0).select(*keys, F.col("radius").alias("d")), list(keys))
    cells = grid.cell_status(at, [*keys, "d"], "d", m)
    counts = grid.approx_outlier_counts(cells, [*keys, "d"]).select(*keys, "sure_outliers", "uncertain_points")
    return (
        n_points.join(radius, list(keys), "left")
        .join(counts, list(keys), "left")
        .select(*keys, "n_points", "radius", "sure_outliers", "uncertain_points")
    )


def auto_radius_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Per set, grid outliers with d = the k-center radius (k = 50, groups = 4, m = 20)."""
    return radius_outliers(table_points(spark, base), KEYS, AUTO_K, GROUPS, AUTO_M, "point_id")


def kcenter_partition_coreset(spark: SparkSession, base: str) -> DataFrame:
    """Coreset radius with the groups taken as the partitions that hold the points (k = 8).

    This mirrors an implementation that runs farthest-first inside each
    physical partition: the answer depends on how Spark lays out the data, so it
    is not reproducible across cluster sizes.  The seeded ``kcenter_radius``
    is the reproducible form.
    """
    pts = table_points(spark, base).withColumn("part", F.spark_partition_id())
    core = kcenter.farthest_first(pts, ["set_id", "part"], K, ["point_id"])
    centers = kcenter.farthest_first(core.drop("rank", "part"), KEYS, K, ["point_id"])
    near = kcenter.nearest_center(table_points(spark, base), centers, KEYS)
    groups = pts.groupBy("set_id").agg(F.countDistinct("part").cast("int").alias("groups"))
    return kcenter.kcenter_radius(near, centers, KEYS).join(groups, KEYS).select(
        "set_id", "groups", "centers", "radius"
    )


# Reference SQL (DuckDB, tables as views under their names): farthest-first as a
# recursive query that carries the chosen coordinates of every group in lists.
_FFT_CTE = """
{name}_v AS ({points}),
{name} AS (
  SELECT {keys}, 1 AS rank, [{idc}] AS ids, [x] AS xs, [y] AS ys
  FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS r FROM {name}_v) WHERE r = 1
  UNION ALL
  SELECT {keys}, rank, ids, xs, ys FROM (
    SELECT {fkeys}, f.rank + 1 AS rank, list_append(f.ids, v.{idc}) AS ids,
           list_append(f.xs, v.x) AS xs, list_append(f.ys, v.y) AS ys,
           list_min(list_transform(range(1, len(f.xs) + 1),
                    lambda i: (v.x - f.xs[i]) * (v.x - f.xs[i]) + (v.y - f.ys[i]) * (v.y - f.ys[i]))) AS d2,
           row_number() OVER (PARTITION BY {fkeys_bare} ORDER BY d2 DESC, {vorder}) AS pick
    FROM {name} f JOIN {name}_v v ON {join} WHERE f.rank < {k}
  ) WHERE pick = 1 AND d2 > 0
),
{name}_rows AS (
  SELECT {fkeys}, (r.i)::INTEGER AS rank, f.ids[r.i] AS {idc}, f.xs[r.i] AS x, f.ys[r.i] AS y
  FROM (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY rank DESC) = 1) f,
       range(1, {k} + 1) r(i) WHERE r.i <= len(f.ids)
)
"""


def farthest_first_cte(name: str, points: str, keys: list[str], k: int, order: tuple[str, ...] = ("point_id",)) -> str:
    """CTEs ``<name>_v``, ``<name>`` and ``<name>_rows``: farthest-first per key, ties by ``order``."""
    return _FFT_CTE.format(
        idc=order[0],
        order=", ".join(order),
        vorder=", ".join(f"v.{c}" for c in order),
        name=name,
        points=points,
        keys=", ".join(keys),
        fkeys=", ".join(f"f.{c} AS {c}" for c in keys),
        fkeys_bare=", ".join(f"f.{c}" for c in keys),
        join=" AND ".join(f"f.{c} = v.{c}" for c in keys),
        k=k,
    )


_VALID = "SELECT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)"
_GROUPED = f"SELECT *, ((point_id % {GROUPS}) + {GROUPS}) % {GROUPS} AS grp FROM ({_VALID}) p"

FARTHEST_FIRST_CENTERS_SQL = (
    "WITH RECURSIVE " + farthest_first_cte("ff", _VALID, ["set_id"], K) + "SELECT set_id, rank, point_id, x, y FROM ff_rows"
)

KCENTER_CORESET_SQL = (
    "WITH RECURSIVE " + farthest_first_cte("core", _GROUPED, ["set_id", "grp"], K)
    + "SELECT set_id, grp::INTEGER AS grp, rank, point_id, x, y FROM core_rows"
)

_CENTERS_CTE = (
    "WITH RECURSIVE " + farthest_first_cte("core", _GROUPED, ["set_id", "grp"], K) + ", "
    + farthest_first_cte("cen", "SELECT set_id, point_id, x, y FROM core_rows", ["set_id"], K)
)

KCENTER_CENTERS_SQL = _CENTERS_CTE + "SELECT set_id, rank, point_id, x, y FROM cen_rows"

KCENTER_RADIUS_SQL = _CENTERS_CTE + f"""
, near AS (
  SELECT p.set_id, min((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS d2
  FROM ({_VALID}) p JOIN cen_rows c USING (set_id) GROUP BY p.set_id, p.point_id
)
SELECT n.set_id, (SELECT count(*) FROM cen_rows c WHERE c.set_id = n.set_id)::INTEGER AS centers,
       sqrt(max(n.d2)) AS radius
FROM near n GROUP BY n.set_id
"""

NEAREST_CENTER_SQL = _CENTERS_CTE + f"""
SELECT point_id, set_id, center_rank, sqrt(d2) AS distance FROM (
  SELECT p.point_id, p.set_id, c.rank AS center_rank, (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d2,
         row_number() OVER (PARTITION BY p.point_id ORDER BY (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.rank) AS r
  FROM ({_VALID}) p JOIN cen_rows c USING (set_id)
) WHERE r = 1
"""

CLUSTER_SIZES_SQL = f"""
WITH n AS ({NEAREST_CENTER_SQL.replace("WITH RECURSIVE", "SELECT * FROM (WITH RECURSIVE", 1)}))
SELECT n.set_id, n.center_rank, c.point_id, count(*)::BIGINT AS points, max(n.distance) AS max_distance
FROM n JOIN ({KCENTER_CENTERS_SQL}) c ON c.set_id = n.set_id AND c.rank = n.center_rank
GROUP BY n.set_id, n.center_rank, c.point_id
"""

_AUTO_CTE = (
    "WITH RECURSIVE " + farthest_first_cte("core", _GROUPED, ["set_id", "grp"], AUTO_K) + ", "
    + farthest_first_cte("cen", "SELECT set_id, point_id, x, y FROM core_rows", ["set_id"], AUTO_K)
)

AUTO_RADIUS_OUTLIERS_SQL = _AUTO_CTE + f"""
, near AS (
  SELECT p.set_id, p.point_id, min((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS d2
  FROM ({_VALID}) p JOIN cen_rows c USING (set_id) GROUP BY p.set_id, p.point_id
),
rad AS (SELECT set_id, count(*) AS n_points, sqrt(max(d2)) AS radius FROM near GROUP BY set_id),
pts AS (SELECT p.*, r.radius AS d FROM ({_VALID}) p JOIN rad r USING (set_id) WHERE r.radius > 0),
cells AS (
  SELECT set_id,
         CAST(round((x - x % (d / (2 * sqrt(2)))) / (d / (2 * sqrt(2)))) AS BIGINT)
           - CASE WHEN x % (d / (2 * sqrt(2))) < 0 THEN 1 ELSE 0 END AS i,
         CAST(round((y - y % (d / (2 * sqrt(2)))) / (d / (2 * sqrt(2)))) AS BIGINT)
           - CASE WHEN y % (d / (2 * sqrt(2))) < 0 THEN 1 ELSE 0 END AS j,
         count(*) AS size
  FROM pts GROUP BY ALL
),
st AS (
  SELECT a.set_id, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3, sum(b.size) AS n7
  FROM cells a JOIN cells b ON a.set_id = b.set_id AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
  GROUP BY a.set_id, a.i, a.j, a.size
),
g AS (
  SELECT set_id, coalesce(sum(size) FILTER (WHERE n7 <= {AUTO_M}), 0)::BIGINT AS sure_outliers,
         coalesce(sum(size) FILTER (WHERE n7 > {AUTO_M} AND n3 <= {AUTO_M}), 0)::BIGINT AS uncertain_points
  FROM st GROUP BY set_id
)
SELECT r.set_id, r.n_points::BIGINT AS n_points, r.radius, g.sure_outliers, g.uncertain_points
FROM rad r LEFT JOIN g USING (set_id)
"""

