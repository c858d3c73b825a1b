"""Job runs: check every submitted run, then execute the valid ones, all runs of a program in one plan.

Runs are a small catalog.  Each valid run is joined to the rows of its target
(points of its set, or items of its feed); the run id becomes the key and the
run's parameters become per-key columns, so the same operators serve every run
at once.  Two runs on the same set each get their own copy of its points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.operators import frequent as fq
from rarity.operators import grid, kcenter, neighbors
from rarity.operators.joins import join_small
from rarity.operators.topk import top_k
from rarity.plans.clusters import radius_outliers
from rarity.plans.common import outlier_counts, table_points, write_table
from rarity.session import fresh_path, materialize
from rarity.sources import feeds as fsrc
from rarity.sources import runs as rsrc
from rarity.sources.tables import read_table

KEYS = ["run_id"]


def _checked(spark: SparkSession, base: str) -> DataFrame:
    return rsrc.validate_runs(
        read_table(spark, base, "runs"), read_table(spark, base, "point_sets"), read_table(spark, base, "feeds")
    )


def validate_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every run with its normalised program, verdict and first failing check."""
    return _checked(spark, base).select("run_id", "program", "valid", "reason")


def _runs(spark: SparkSession, base: str, program: str) -> DataFrame:
    return rsrc.valid_runs(_checked(spark, base), program)


def _run_points(spark: SparkSession, base: str, runs: DataFrame, params: list[str]) -> DataFrame:
    r = runs.select("run_id", "set_id", *params)
    return join_small(table_points(spark, base), r, ["set_id"])


def outlier_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per valid outliers run: n_points, exact outliers, sure and uncertain points at the run's d and m."""
    runs = _runs(spark, base, "outliers")
    pts = _run_points(spark, base, runs, ["d", "m"])
    counts = outlier_counts(pts, ["run_id", "set_id", "d", "m"], "d", "m")
    return (
        runs.select("run_id", "set_id")
        .join(counts.drop("set_id"), KEYS, "left")
        .select(
            "run_id",
            "set_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ["n_points", "exact_outliers", "sure_outliers", "uncertain_points"]],
        )
    )


def _max_param(runs: DataFrame, col: str) -> int:
    row = runs.agg(F.max(col).alias("v")).collect()[0]
    return int(row["v"] or 0)


def run_top_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Per valid outliers run: its first top_n exact outliers by (ball_size, point_id)."""
    runs = _runs(spark, base, "outliers")
    pts = _run_points(spark, base, runs, ["d", "m", "top_n"])
    keys = ["run_id", "d", "m", "top_n"]
    outs = neighbors.exact_outliers(pts, keys, "d", "m")
    limit = max(_max_param(runs, "top_n"), 1)
    return top_k(outs, KEYS, ["ball_size", "point_id"], limit, per_key_limit="top_n").select(
        "run_id", "rank", "point_id", "x", "y", "ball_size"
    )


def run_smallest_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per valid outliers run: its first top_n non-empty cells by (size, i, j)."""
    runs = _runs(spark, base, "outliers")
    pts = _run_points(spark, base, runs, ["d", "top_n"])
    cells = grid.cell_counts(pts, ["run_id", "d", "top_n"], "d")
    limit = max(_max_param(runs, "top_n"), 1)
    return grid.smallest_cells(cells, KEYS, limit, per_key_limit="top_n").select("run_id", "rank", "i", "j", "size")


def _kcenter_points(spark: SparkSession, base: str):
    runs = _runs(spark, base, "kcenter")
    pts = _run_points(spark, base, runs, ["k", "n_groups", "m"])
    return runs, pts


def kcenter_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per valid kcenter run: radius of its coreset centers and grid counts at d = radius."""
    runs, pts = _kcenter_points(spark, base)
    keys = ["run_id", "k", "n_groups", "m"]
    counts = radius_outliers(pts, keys, "k", "n_groups", "m", "point_id")
    return runs.select("run_id", "set_id").join(
        counts.select("run_id", "n_points", "radius", "sure_outliers", "uncertain_points"), KEYS, "left"
    ).select(
        "run_id",
        "set_id",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
        "radius",
        "sure_outliers",
        "uncertain_points",
    )


def kcenter_run_centers(spark: SparkSession, base: str) -> DataFrame:
    """Per valid kcenter run: its centers in order of choice and their cluster sizes."""
    _, pts = _kcenter_points(spark, base)
    keys = ["run_id", "k", "n_groups"]
    centers = kcenter.kcenter_centers(pts, keys, "k", "n_groups", "point_id")
    near = kcenter.nearest_center(pts, centers, keys)
    sizes = near.groupBy("run_id", F.col("center_rank").alias("rank")).agg(F.count("*").alias("cluster_points"))
    return centers.join(sizes, ["run_id", "rank"], "left").select(
        "run_id", "rank", "point_id", "x", "y", F.coalesce(F.col("cluster_points"), F.lit(0)).alias("cluster_points")
    )


def run_items(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(runs with parameters, items of each run's feed with the run's parameters attached)."""
    runs = _runs(spark, base, "frequent").select(
        "run_id", "feed_id", "n", "phi", "eps", "delta", F.col("salt").alias("seed")
    )
    items = fsrc.feed_items(read_table(spark, base, "feed_lines"))
    return runs, join_small(items, runs, ["feed_id"])


def frequent_items_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per valid frequent run: exact, reservoir and sticky answers over its feed's first n items."""
    runs, items = run_items(spark, base)
    report = fq.frequent_items_report(fq.prefix(items), KEYS, runs)
    return report.select("run_id", "method", "structure_size", "n_reported", "item", "flag")


def run_outlier_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per valid outliers run: every non-empty cell with n3, n7 and status at the run's d and m."""
    pts = _run_points(spark, base, _runs(spark, base, "outliers"), ["d", "m"])
    return grid.cell_status(pts, ["run_id", "d", "m"], "d", "m").select("run_id", "i", "j", "size", "n3", "n7", "status")


def outlier_run_listing(spark: SparkSession, base: str, rejected_path: str | None = None) -> DataFrame:
    """Per valid outliers run, one report: its counts, its first top_n outliers and its first top_n smallest cells.

    Runs that are not valid are written with their reason to a table of their own (``rejected_path``, or a
    fresh folder below the shared folder).
    """
    rejected = _checked(spark, base).where(~F.col("valid")).select("run_id", "program", "reason")
    write_table(rejected, rejected_path or fresh_path(spark, "rejected_runs"))
    counts = outlier_run_report(spark, base)
    names = ["n_points", "exact_outliers", "sure_outliers", "uncertain_points"]
    counts = counts.select("run_id", F.inline(F.array(*[F.struct(F.lit(n).alias("section"), F.col(n).alias("value")) for n in names])))
    parts = [
        counts.withColumn("rank", F.lit(0)),
        run_top_outliers(spark, base).withColumnRenamed("ball_size", "value").withColumn("section", F.lit("outlier")),
        run_smallest_cells(spark, base).withColumnRenamed("size", "value").withColumn("section", F.lit("cell")),
    ]
    report = parts[1].unionByName(parts[2], allowMissingColumns=True).unionByName(parts[0], allowMissingColumns=True)
    return report.select("run_id", "section", "rank", "value", "point_id", "x", "y", "i", "j")


def kcenter_run_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Per valid kcenter run: every point of its set with its nearest center and the distance."""
    _, pts = _kcenter_points(spark, base)
    keys = ["run_id", "k", "n_groups"]
    centers = materialize(kcenter.kcenter_centers(pts, keys, "k", "n_groups", "point_id"))
    return kcenter.nearest_center(pts, centers, keys).select("run_id", "point_id", "center_rank", "distance")


# Reference SQL (DuckDB, tables as views under their names) for the reports above.
VALIDATE_RUNS_SQL = """
WITH r AS (SELECT *, lower(trim(program)) AS prog FROM runs),
c AS (
  SELECT r.*,
    CASE WHEN prog IN ('outliers', 'kcenter') THEN set_id IN (SELECT set_id FROM point_sets WHERE origin = 'table')
         WHEN prog = 'frequent' THEN feed_id IN (SELECT feed_id FROM feeds) END AS target_ok,
    CASE WHEN prog = 'outliers' THEN coalesce(isfinite(d) AND d > 0 AND m >= 0 AND top_n >= 0 AND n_groups >= 1, false)
         WHEN prog = 'kcenter' THEN coalesce(m >= 0 AND k >= 1 AND n_groups >= 1, false)
         ELSE coalesce(n >= 1 AND isfinite(phi) AND isfinite(eps) AND isfinite(delta) AND eps > 0 AND eps < phi
                       AND phi <= 1 AND delta > 0 AND delta < 1 AND salt IS NOT NULL, false) END AS params_ok
  FROM r
)
SELECT run_id, prog AS program,
       CASE WHEN prog NOT IN ('outliers', 'kcenter', 'frequent') OR prog IS NULL THEN 'unknown_program'
            WHEN NOT coalesce(target_ok, false) THEN 'unknown_target'
            WHEN NOT params_ok THEN 'bad_parameter' END AS reason,
       reason IS NULL AS valid
FROM c
"""

_OUTLIER_RUN_POINTS_SQL = f"""
SELECT v.run_id, v.d, v.m, v.top_n, p.point_id, p.x, p.y
FROM ({VALIDATE_RUNS_SQL}) c JOIN runs v USING (run_id)
JOIN points p ON p.set_id = v.set_id
WHERE c.valid AND c.program = 'outliers' AND isfinite(p.x) AND isfinite(p.y)
"""

_RUN_BALLS_SQL = f"""
WITH v AS ({_OUTLIER_RUN_POINTS_SQL})
SELECT a.run_id, a.top_n, a.m, a.point_id, a.x, a.y, count(*)::BIGINT AS ball_size
FROM v a JOIN v b ON a.run_id = b.run_id AND b.x > a.x - a.d AND b.x < a.x + a.d
 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < a.d
GROUP BY a.run_id, a.top_n, a.m, a.point_id, a.x, a.y
"""

RUN_TOP_OUTLIERS_SQL = f"""
SELECT run_id, rank::INTEGER AS rank, point_id, x, y, ball_size FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ball_size, point_id) AS rank
  FROM ({_RUN_BALLS_SQL}) b WHERE ball_size <= m
) WHERE rank <= top_n
"""

_RUN_CELL = """
CAST(round(({c} - {c} % (d / (2 * sqrt(2)))) / (d / (2 * sqrt(2)))) AS BIGINT)
  - CASE WHEN {c} % (d / (2 * sqrt(2))) < 0 THEN 1 ELSE 0 END
"""

RUN_SMALLEST_CELLS_SQL = f"""
WITH cells AS (
  SELECT run_id, top_n, {_RUN_CELL.format(c='x')} AS i, {_RUN_CELL.format(c='y')} AS j, count(*)::BIGINT AS size
  FROM ({_OUTLIER_RUN_POINTS_SQL}) p GROUP BY ALL
)
SELECT run_id, rank::INTEGER AS rank, i, j, size FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY size, i, j) AS rank FROM cells
) WHERE rank <= top_n
"""

OUTLIER_RUN_REPORT_SQL = f"""
WITH pts AS ({_OUTLIER_RUN_POINTS_SQL}),
cells AS (
  SELECT run_id, m, {_RUN_CELL.format(c='x')} AS i, {_RUN_CELL.format(c='y')} AS j, count(*) AS size
  FROM pts GROUP BY ALL
),
st AS (
  SELECT a.run_id, a.m, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3, sum(b.size) AS n7
  FROM cells a JOIN cells b ON a.run_id = b.run_id AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
  GROUP BY a.run_id, a.m, a.i, a.j, a.size
),
g AS (
  SELECT run_id, sum(size) AS n_points, coalesce(sum(size) FILTER (WHERE n7 <= m), 0) AS sure_outliers,
         coalesce(sum(size) FILTER (WHERE n7 > m AND n3 <= m), 0) AS uncertain_points
  FROM st GROUP BY run_id
),
e AS (SELECT run_id, count(*) FILTER (WHERE ball_size <= m) AS exact_outliers FROM ({_RUN_BALLS_SQL}) b GROUP BY run_id)
SELECT v.run_id, v.set_id, coalesce(g.n_points, 0)::BIGINT AS n_points, coalesce(e.exact_outliers, 0)::BIGINT AS exact_outliers,
       coalesce(g.sure_outliers, 0)::BIGINT AS sure_outliers, coalesce(g.uncertain_points, 0)::BIGINT AS uncertain_points
FROM ({VALIDATE_RUNS_SQL}) c JOIN runs v USING (run_id)
LEFT JOIN g USING (run_id) LEFT JOIN e USING (run_id)
WHERE c.valid AND c.program = 'outliers'
"""

OUTLIER_RUN_LISTING_SQL = f"""
WITH r AS ({OUTLIER_RUN_REPORT_SQL})
SELECT run_id, s.section, 0 AS rank, s.value, NULL::BIGINT AS point_id, NULL::DOUBLE AS x, NULL::DOUBLE AS y,
       NULL::BIGINT AS i, NULL::BIGINT AS j
FROM (SELECT run_id, unnest([{{'section': 'n_points', 'value': n_points}}, {{'section': 'exact_outliers', 'value': exact_outliers}},
                             {{'section': 'sure_outliers', 'value': sure_outliers}},
                             {{'section': 'uncertain_points', 'value': uncertain_points}}]) AS s FROM r)
UNION ALL SELECT run_id, 'outlier', rank, ball_size, point_id, x, y, NULL, NULL FROM ({RUN_TOP_OUTLIERS_SQL}) o
UNION ALL SELECT run_id, 'cell', rank, size, NULL, NULL, NULL, i, j FROM ({RUN_SMALLEST_CELLS_SQL}) c
"""
