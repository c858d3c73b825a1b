"""Boundary rules: strict distance, coincident points, negative cells, float thresholds, bad lines."""

import datetime as dt

from pyspark.sql import functions as F

from rarity.functions.grid import floor_quotient
from rarity.operators import frequent as fq
from rarity.operators import grid, neighbors
from rarity.sources import feeds as fsrc


def _pts(spark, rows):
    return spark.createDataFrame(rows, "id long, x double, y double").withColumn("set_id", F.lit(1))


def test_distance_exactly_d_does_not_count(spark):
    got = neighbors.ball_sizes(_pts(spark, [(0, 0.0, 0.0), (1, 3.0, 4.0)]), ["set_id"], 5.0).collect()
    assert sorted(r["ball_size"] for r in got) == [1, 1]


def test_coincident_points_count_each_other(spark):
    pts = _pts(spark, [(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 1.0, 1.0)])
    assert sorted(r["ball_size"] for r in neighbors.ball_sizes(pts, ["set_id"], 1.0).collect()) == [3, 3, 3]
    cells = grid.cell_counts(pts, ["set_id"], 1.0).collect()
    assert [(r["i"], r["j"], r["size"]) for r in cells] == [(2, 2, 3)]


def test_negative_coordinates_round_down(spark):
    pts = _pts(spark, [(0, -0.1, -0.1), (1, 0.1, 0.1)])
    cells = grid.cell_neighborhoods(grid.cell_counts(pts, ["set_id"], 1.0), ["set_id"]).collect()
    assert sorted((r["i"], r["j"], r["n3"], r["n7"]) for r in cells) == [(-1, -1, 2, 2), (0, 0, 2, 2)]


def test_cell_boundary_uses_exact_quotient(spark):
    row = spark.range(1).select(floor_quotient(F.lit(1.0), F.lit(0.1)).alias("i")).collect()[0]
    assert row["i"] == 9


def test_negative_zero_is_one_location(spark):
    pts = _pts(spark, [(0, -0.0, 0.0), (1, 0.0, -0.0)])
    locs = neighbors.locations(pts, ["set_id"]).collect()
    assert [(r["x"], r["y"], r["w"]) for r in locs] == [(0.0, 0.0, 2)]


def _items(spark, rows, **params):
    df = spark.createDataFrame(rows, "feed_id long, seq long, pos long, item long")
    return fq.with_params(df, **params)


def test_float_threshold_is_a_double_product(spark):
    rows = [(1, i, i, 7 if i < 7 else 1000 + i) for i in range(100)]
    pre = fq.prefix(_items(spark, rows, n=100, phi=0.07, eps=0.01, delta=0.1, seed=F.lit(42).cast("long")))
    truth = fq.true_frequent_items(fq.item_counts(pre, ["feed_id"])).collect()
    assert truth == []


def test_sticky_cutoff_truncates(spark):
    df = spark.range(1).select(F.lit(1000).alias("n"), F.lit(0.06).alias("phi"), F.lit(0.04).alias("eps"))
    assert df.select(fq.sticky_cutoff().alias("t")).collect()[0]["t"] == 19


def test_sticky_is_exact_when_rate_reaches_one(spark):
    rows = [(1, 10 * i, i, i % 5) for i in range(40)]
    pre = fq.prefix(_items(spark, rows, n=40, phi=0.5, eps=0.01, delta=0.01, seed=F.lit(3).cast("long")))
    counts = {r["item"]: r["freq"] for r in fq.item_counts(pre, ["feed_id"]).collect()}
    table = {r["item"]: r["est_freq"] for r in fq.sticky_counts(pre, ["feed_id"]).collect()}
    assert table == counts


def test_short_stream_fills_reservoir_with_everything(spark):
    rows = [(1, i, i, 100 + i) for i in range(5)]
    pre = fq.prefix(_items(spark, rows, n=1000, phi=0.06, eps=0.03, delta=0.1, seed=F.lit(42).cast("long")))
    res = fq.reservoir_sample(pre, ["feed_id"]).collect()
    assert sorted((r["slot"], r["item"]) for r in res) == [(i, 100 + i) for i in range(5)]


def test_feed_line_reasons(spark):
    # Made-up feed lines: padded but valid values, then malformed ones.
    t = dt.datetime(2026, 3, 1)
    lines = [" +007\r\n", "-3", "", "7.0", "x7", "--7", "1_7", "0x7", "NULL", "9223372036854775807", "9223372036854775808", "٣"]
    df = spark.createDataFrame([(1, i, t, s) for i, s in enumerate(lines)], "feed_id long, seq long, received_at timestamp_ntz, line string")
    got = {r["seq"]: (r["item"], r["reason"]) for r in fsrc.classify_arrivals(fsrc.arrivals(df)).collect()}
    assert got[0] == (7, None) and got[1] == (-3, None) and got[9] == (9223372036854775807, None)
    assert got[2][1] == "blank" and got[10][1] == "overflow"
    assert all(got[i][1] == "syntax" for i in [3, 4, 5, 6, 7, 8, 11])


def test_balls_far_from_the_origin(spark):
    for far in (1e11, 1e12):
        rows = [(0, far, 0.0), (1, far + 10.5, 0.0), (2, far + 5.0, 0.0), (3, far, 9.5)]
        got = neighbors.ball_sizes(_pts(spark, rows), ["set_id"], 10.0).collect()
        assert {r["id"]: r["ball_size"] for r in got} == {0: 3, 1: 2, 2: 3, 3: 2}


def test_event_counts_of_an_empty_table(spark, tmp_path, data_root):
    from rarity.plans import events

    table = spark.read.parquet(f"{data_root}/sf0.001/events.parquet").limit(0)
    table.write.parquet(f"{tmp_path}/events.parquet")
    assert [tuple(r) for r in events.event_outlier_counts(spark, str(tmp_path)).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in events.event_exact_outliers(spark, str(tmp_path)).collect()] == [(0, 0, 0)]
