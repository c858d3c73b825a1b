"""Reports keep a row for feeds with a single item and for empty event tables; run reports agree with each other."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rarity.oracle_check import compare
from rarity.plans import events, feeds, runs


def test_feeds_with_one_item_are_reported(spark, tmp_path):
    rows = [(1, s, dt.datetime(2026, 3, 1), "7") for s in range(10)] + [(2, 5, dt.datetime(2026, 3, 1), "3")]
    lines = spark.createDataFrame(rows, "feed_id long, seq long, received_at timestamp_ntz, line string")
    lines.coalesce(1).write.parquet(str(tmp_path / "made"))
    os.rename(next((tmp_path / "made").glob("*.parquet")), tmp_path / "feed_lines.parquet")
    base = str(tmp_path)
    for name, count in (("frequent_items_phi_sweep", 10), ("frequent_items_report", 6), ("estimate_quality", 4)):
        got = getattr(feeds, name)(spark, base)
        ok, message = compare(got, getattr(feeds, f"{name.upper()}_SQL"), base)
        assert ok and got.count() == count, (name, message)


def test_empty_events_have_a_row_per_k(spark, data_root, tmp_path):
    spark.read.parquet(os.path.join(data_root, "sf0.001", "events.parquet")).limit(0).write.parquet(str(tmp_path / "events.parquet"))
    got = events.event_auto_radius_outliers(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(8, None, None, None), (50, None, None, None)]


def test_run_cells_and_assignments_agree_with_the_run_reports(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    size = F.col("size")
    sums = runs.run_outlier_cells(spark, base).groupBy("run_id").agg(
        F.sum(size), F.sum(F.when(F.col("status") == "sure", size).otherwise(0)), F.sum(F.when(F.col("status") == "uncertain", size).otherwise(0))
    ).collect()
    report = {r.run_id: (r.n_points, r.sure_outliers, r.uncertain_points) for r in runs.outlier_run_report(spark, base).collect()}
    assert {r[0]: tuple(r[1:]) for r in sums} == {k: v for k, v in report.items() if v[0]}
    placed = runs.kcenter_run_assignments(spark, base)
    radius = {r.run_id: (r.n, r.d) for r in placed.groupBy("run_id").agg(F.count("*").alias("n"), F.max("distance").alias("d")).collect()}
    report = {r.run_id: (r.n_points, r.radius) for r in runs.kcenter_run_report(spark, base).collect() if r.n_points}
    assert radius == report
    sizes = {(r.run_id, r.center_rank): r["count"] for r in placed.groupBy("run_id", "center_rank").count().collect()}
    assert sizes == {(r.run_id, r.rank): r.cluster_points for r in runs.kcenter_run_centers(spark, base).collect() if r.cluster_points}
