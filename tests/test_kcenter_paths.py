"""Farthest-first: shortlists of any size give what a sequential model gives."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarity.operators import kcenter
from tests import brute


@pytest.fixture(scope="module")
def clouds(spark):
    rnd = random.Random(11)
    rows = []
    pid = 0
    for set_id in (1, 2, 3):
        for _ in range(300):
            cx, cy = rnd.choice([(0, 0), (50, 10), (-30, 80)])
            rows.append((pid * 7 + set_id, set_id, cx + rnd.gauss(0, 3), cy + rnd.gauss(0, 3)))
            pid += 1
        rows.append((pid * 7, set_id, 1000.0 * set_id, -500.0))
        rows += [(pid * 7 + 10**6 + j, set_id, 2.0, 2.0) for j in range(3)]
        pid += 1
    return spark.createDataFrame(rows, "point_id long, set_id long, x double, y double"), rows


@pytest.mark.parametrize("k", [1, 5, 12])
def test_paths_agree_with_model(clouds, k):
    df, rows = clouds
    fast = kcenter.farthest_first(df, ["set_id"], k, ["point_id"]).collect()
    dist = kcenter.farthest_first(df, ["set_id"], k, ["point_id"], max_group_rows=0).collect()
    key = lambda r: (r["set_id"], r["rank"])
    assert sorted(map(tuple, fast), key=repr) == sorted(map(tuple, dist), key=repr)
    for set_id in (1, 2, 3):
        want = brute.farthest_first([(p, x, y) for p, s, x, y in rows if s == set_id], k)
        got = [r["point_id"] for r in sorted(fast, key=key) if r["set_id"] == set_id]
        assert got == want


def test_short_lists_give_several_centers_a_pass(spark, clouds):
    df, rows = clouds
    # Null is a key like any other, and 200 copies of one far point fit no list.
    rows = [(p, None if s == 3 else s, x, y) for p, s, x, y in rows] + [(10**7 + i, None, 9000.0, 9000.0) for i in range(200)]
    df = spark.createDataFrame(rows, df.schema)
    got = kcenter.farthest_first(df, ["set_id"], 9, ["point_id"], max_group_rows=60).collect()
    for set_id in (1, 2, None):
        want = brute.farthest_first([(p, x, y) for p, s, x, y in rows if s == set_id], 9)
        mine = sorted((r["rank"], r["point_id"]) for r in got if r["set_id"] == set_id)
        assert mine == list(enumerate(want, 1))


def test_no_centers_wanted_is_an_error(clouds):
    with pytest.raises(ValueError):
        kcenter.farthest_first(clouds[0], ["set_id"], 0, ["point_id"])


def test_one_group_coreset_is_plain_farthest_first(clouds):
    df, _ = clouds
    plain = kcenter.farthest_first(df, ["set_id"], 6, ["point_id"]).select("set_id", "rank", "point_id")
    cored = kcenter.kcenter_centers(df, ["set_id"], 6, 1, "point_id").select("set_id", "rank", "point_id")
    assert sorted(plain.collect()) == sorted(cored.collect())


def test_centers_are_input_points_and_radius_bounds(clouds):
    df, _ = clouds
    centers = kcenter.kcenter_centers(df, ["set_id"], 4, 3, "point_id")
    assert centers.join(df, ["set_id", "point_id", "x", "y"], "left_anti").count() == 0
    near = kcenter.nearest_center(df, centers, ["set_id"])
    radius = kcenter.kcenter_radius(near, centers, ["set_id"])
    exact = kcenter.farthest_first(df, ["set_id"], 4, ["point_id"])
    r_ff = kcenter.kcenter_radius(kcenter.nearest_center(df, exact, ["set_id"]), exact, ["set_id"])
    both = radius.join(r_ff.withColumnRenamed("radius", "ff").drop("centers"), "set_id").collect()
    # Farthest-first is a 2-approximation and the coreset a 4-approximation, so they stay within 4x.
    for r in both:
        assert r["radius"] <= 4 * r["ff"] + 1e-9 and r["ff"] <= 4 * r["radius"] + 1e-9


def test_groups_follow_ids_not_layout(clouds):
    df, _ = clouds
    a = kcenter.kcenter_centers(df, ["set_id"], 5, 4, "point_id").collect()
    b = kcenter.kcenter_centers(df.repartition(13, F.rand(3)), ["set_id"], 5, 4, "point_id").collect()
    assert sorted(a) == sorted(b)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=40),
    st.integers(1, 12),
)
def test_coincident_points_never_give_two_centers(spark, cells, k):
    rows = [(i, 1, float(x), float(y)) for i, (x, y) in enumerate(cells)]
    df = spark.createDataFrame(rows, "point_id long, set_id long, x double, y double")
    centers = kcenter.farthest_first(df, ["set_id"], k, ["point_id"]).collect()
    spots = [(r["x"], r["y"]) for r in centers]
    assert len(spots) == len(set(spots)) == min(k, len(set(cells)))
    assert [r["point_id"] for r in sorted(centers, key=lambda r: r["rank"])] == brute.farthest_first(
        [(p, x, y) for p, _, x, y in rows], k
    )
