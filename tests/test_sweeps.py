"""The sweeps agree with the single-parameter reports they generalise."""

import os

import pytest
from pyspark.sql import functions as F

from rarity.operators import kcenter
from rarity.plans import clusters, feeds, points
from rarity.plans.common import table_points


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_kcenter_sweeps_match_single_runs(spark, base):
    standard = {r["set_id"]: r["radius"] for r in clusters.kcenter_radius(spark, base).collect()}
    by_k = {(r["set_id"], r["k"]): r["radius"] for r in clusters.kcenter_radius_sweep(spark, base).collect()}
    by_groups = {(r["set_id"], r["n_groups"]): r["radius"] for r in clusters.kcenter_groups_sweep(spark, base).collect()}
    pts = table_points(spark, base)
    ff = kcenter.farthest_first(pts, ["set_id"], 8, ["point_id"])
    whole = {r["set_id"]: r["radius"] for r in kcenter.kcenter_radius(kcenter.nearest_center(pts, ff, ["set_id"]), ff, ["set_id"]).collect()}
    for set_id, radius in standard.items():
        assert by_k[(set_id, 8)] == radius
        assert by_groups[(set_id, 4)] == radius
        assert by_groups[(set_id, 1)] == whole[set_id]


def test_radius_sweep_matches_summary_at_ten(spark, base):
    summary = {r["set_id"]: tuple(r)[2:] for r in points.outlier_summary(spark, base).collect()}
    swept = points.outlier_radius_sweep(spark, base).where(F.col("d") == 10.0).collect()
    assert {r["set_id"]: (r["exact_outliers"], r["sure_outliers"], r["uncertain_points"]) for r in swept} == summary
    by_set = {}
    for r in points.outlier_radius_sweep(spark, base).collect():
        by_set.setdefault(r["set_id"], []).append((r["d"], r["exact_outliers"]))
    for rows in by_set.values():
        counts = [c for _, c in sorted(rows)]
        assert counts == sorted(counts, reverse=True)


def test_phi_sweep_bounds(spark, base):
    for r in feeds.frequent_items_phi_sweep(spark, base).collect():
        assert r["true_frequent"] <= int(1 / r["phi"])
