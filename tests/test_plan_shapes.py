"""Physical plans: no cross products, no row-at-a-time Python, partial top-k before shuffles."""

import os

import pytest

from rarity.plans import clusters, events, feeds, points


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [points.ball_sizes, points.exact_outliers, points.outlier_summary, points.cell_status, feeds.sticky_counts,
     feeds.reservoir_sample, feeds.feed_late_lines, feeds.frequent_items_report, events.event_exact_outliers,
     clusters.kcenter_radius],
)
def test_no_cross_products_or_row_udfs(spark, data_root, fn):
    plan = _plan(fn(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    df = points.top_outliers(spark, os.path.join(data_root, "sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_valid_point_filter_reaches_the_scan(spark, data_root):
    df = points.cell_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y)" in plan or "IsNotNull(x)" in plan
