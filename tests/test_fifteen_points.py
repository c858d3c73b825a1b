"""Golden values on a 15-point set: exact balls, grid cells, outliers and k-center."""

import math

import pytest
from pyspark.sql import functions as F

from rarity.operators import grid, kcenter, neighbors

POINTS = [
    (0, 0.4, 0.9), (1, 0.5, 4.1), (2, 0.8, 0.91), (3, 0.81, 1.1), (4, 1.1, 5.0),
    (5, 1.11, 5.1), (6, 1.5, 1.1), (7, 1.52, 1.11), (8, 1.53, 1.12), (9, 1.54, 1.13),
    (10, 1.51, 3.2), (11, 1.52, 3.6), (12, 3.21, 4.6), (13, 4.11, 4.11), (14, 4.32, 4.3),
]
BALLS_AT_1 = [3, 1, 7, 7, 2, 2, 6, 6, 6, 6, 2, 2, 1, 2, 2]


@pytest.fixture(scope="module")
def pts(spark):
    return spark.createDataFrame(POINTS, "id long, x double, y double").withColumn("set_id", F.lit(1))


def test_ball_sizes(pts):
    got = {r["id"]: r["ball_size"] for r in neighbors.ball_sizes(pts, ["set_id"], 1.0).collect()}
    assert [got[i] for i in range(15)] == BALLS_AT_1


@pytest.mark.parametrize(
    "d,m,ids,cells,sure,uncertain",
    [
        (1.0, 3, [1, 12, 4, 5, 10, 11, 13, 14, 0], 11, 7, 4),
        (1.0, 2, [1, 12, 4, 5, 10, 11, 13, 14], 11, 0, 8),
        (2.0, 5, [13, 14, 12, 1, 4, 5, 10], 10, 3, 6),
    ],
)
def test_outliers(pts, d, m, ids, cells, sure, uncertain):
    outs = neighbors.exact_outliers(pts, ["set_id"], d, m).orderBy("ball_size", "id").collect()
    assert [r["id"] for r in outs] == ids
    counts = grid.approx_outlier_counts(grid.cell_status(pts, ["set_id"], d, m), ["set_id"]).collect()[0]
    assert (counts["cells"], counts["sure_outliers"], counts["uncertain_points"]) == (cells, sure, uncertain)


def test_cells_at_radius_one(pts):
    cells = grid.cell_neighborhoods(grid.cell_counts(pts, ["set_id"], 1.0), ["set_id"])
    got = [tuple(r) for r in cells.orderBy("size", "i", "j").select("i", "j", "size", "n3", "n7").collect()]
    assert got == [
        (1, 2, 1, 3, 7), (1, 11, 1, 1, 5), (2, 2, 1, 3, 7), (2, 3, 1, 3, 7), (4, 9, 1, 2, 3), (4, 10, 1, 2, 3),
        (9, 13, 1, 1, 3), (11, 11, 1, 2, 3), (12, 12, 1, 2, 3), (3, 14, 2, 2, 3), (4, 3, 4, 4, 7),
    ]


@pytest.mark.parametrize(
    "k,groups,centers,radius",
    [
        (3, 1, [0, 14, 5], 1.9416487838947594),
        (3, 2, [0, 14, 4], 1.846104005737488),
        (5, 1, [0, 14, 5, 10, 1], 1.1629703349613008),
        (20, 1, list(range(15)), 0.0),
    ],
)
def test_kcenter(pts, k, groups, centers, radius):
    c = kcenter.kcenter_centers(pts, ["set_id"], k, groups, "id")
    got = [r["id"] for r in c.orderBy("rank").collect()]
    if k == 20:
        assert sorted(got) == centers
    else:
        assert got == centers
    near = kcenter.nearest_center(pts, c, ["set_id"])
    r = kcenter.kcenter_radius(near, c, ["set_id"]).collect()[0]["radius"]
    assert math.isclose(r, radius, rel_tol=0, abs_tol=1e-15)


def test_coreset_of_two_groups(pts):
    core = kcenter.kcenter_coreset(pts, ["set_id"], 3, 2, "id")
    assert sorted(r["id"] for r in core.collect()) == [0, 1, 4, 7, 13, 14]
