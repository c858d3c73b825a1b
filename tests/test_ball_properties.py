"""Exact balls against brute force on dense, gridded and boundary-heavy sets, and the grid laws."""

import math
import pathlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarity.operators import grid, neighbors
from rarity.session import shared_dir


def brute_balls(rows, d):
    out = {}
    for pid, s, x, y in rows:
        out[pid] = sum(1 for _, s2, x2, y2 in rows if s2 == s and math.sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2)) < d)
    return out


def _dense_rows(seed):
    rnd = random.Random(seed)
    rows = []
    pid = 0
    # A tight cluster (many locations per cell, so crossed cells are refined), copies on a 0.01
    # grid, points exactly d apart along both axes, and a sparse background.
    for _ in range(700):
        rows.append((pid, 1, rnd.gauss(0, 2.0), rnd.gauss(0, 2.0)))
        pid += 1
    for _ in range(300):
        rows.append((pid, 1, round(rnd.uniform(5, 9), 2), round(rnd.uniform(-3, 1), 2)))
        pid += 1
    for k in range(40):
        rows.append((pid, 2, 10.0 * k, 0.0))
        rows.append((pid + 1, 2, 10.0 * k, 10.0))
        pid += 2
    for _ in range(200):
        rows.append((pid, 2, rnd.uniform(-200, 200), rnd.uniform(-200, 200)))
        pid += 1
    return rows


@pytest.mark.parametrize("seed,d", [(1, 10.0), (2, 3.0), (3, 0.5)])
def test_balls_match_brute_force(spark, seed, d):
    rows = _dense_rows(seed)
    df = spark.createDataFrame(rows, "id long, set_id long, x double, y double")
    got = {r["id"]: r["ball_size"] for r in neighbors.ball_sizes(df, ["set_id"], d).collect()}
    assert got == brute_balls(rows, d)
    outs = {r["id"] for r in neighbors.exact_outliers(df, ["set_id"], d, 5).collect()}
    assert outs == {k for k, v in brute_balls(rows, d).items() if v <= 5}


points = st.lists(
    st.tuples(
        st.sampled_from([1, 2]),
        st.one_of(st.floats(-30, 30, allow_nan=False), st.integers(-6, 6).map(lambda v: v * 2.5)),
        st.one_of(st.floats(-30, 30, allow_nan=False), st.integers(-6, 6).map(lambda v: v * 2.5)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(points, st.sampled_from([1.0, 2.5, 5.0, 10.0]), st.integers(0, 6))
def test_grid_bounds_exact_counts(spark, pts, d, m):
    rows = [(i, s, x, y) for i, (s, x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, set_id long, x double, y double")
    balls = brute_balls(rows, d)
    cells = grid.cell_status(df, ["set_id"], d, m)
    located = grid.point_status(df, cells, ["set_id"], d).collect()
    for r in located:
        assert r["n3"] <= balls[r["id"]] <= r["n7"]
        if r["status"] == "sure":
            assert balls[r["id"]] <= m
        if r["status"] == "inlier":
            assert balls[r["id"]] > m
    got = {r["id"]: r["ball_size"] for r in neighbors.ball_sizes(df, ["set_id"], d).collect()}
    assert got == balls
    sizes = grid.cell_counts(df, ["set_id"], d).groupBy("set_id").agg(F.sum("size").alias("n")).collect()
    assert sum(r["n"] for r in sizes) == len(rows)


def test_balls_in_blocks_of_a_dense_tile(spark, monkeypatch):
    """A tile that is dealt into blocks gives the same balls, also far from the origin."""
    monkeypatch.setattr(neighbors, "TILE_LOCATIONS", 150)
    monkeypatch.setattr(neighbors, "PAIRS", 1000)
    rows = _dense_rows(4) + [(5000 + i, 3, 1e300 * (i % 2), -1e17 + 10 * i) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, set_id long, x double, y double")
    got = {r["id"]: r["ball_size"] for r in neighbors.ball_sizes(df, ["set_id"], 5.0).collect()}
    assert got == brute_balls(rows, 5.0)


def test_balls_store_no_row_per_cell_around_a_point(spark):
    folder = pathlib.Path(shared_dir(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    df = spark.createDataFrame(_dense_rows(5), "id long, set_id long, x double, y double").repartition(2)
    before = stored()
    assert neighbors.ball_sizes(df, ["set_id"], 3.0).count() == len(_dense_rows(5))
    assert stored() - before < 200 * len(_dense_rows(5))
