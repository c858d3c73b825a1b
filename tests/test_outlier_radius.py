"""The radius for a wanted share of outliers, against all distances."""

import math
import random

import numpy as np

from rarity.operators.radius import outlier_radii


def _expected(points, m, share):
    n = len(points)
    target = math.ceil(n / share)
    if n <= m:
        return n, target, None, n
    x, y = np.array(points).T
    dx, dy = x[:, None] - x, y[:, None] - y
    reach = np.sort(np.sqrt(dx * dx + dy * dy), axis=1)[:, m]
    d = np.sort(reach)[::-1][target - 1]
    return n, target, float(d), int((reach >= d).sum())


def test_radii_equal_brute_force(spark):
    rnd = random.Random(6)
    dense = [(rnd.gauss(0, 0.001), rnd.gauss(0, 0.001)) for _ in range(900)] + [(rnd.uniform(-9, 9), 5.0) for _ in range(60)]
    sets = {
        "dense": dense + [(4000.0, 1.0), (0.02, 0.02)],
        "lattice": [(float(i % 30), float(i // 30)) for i in range(900)],
        "far": [(1e9 + rnd.uniform(0, 50), -1e9 + rnd.gauss(0, 9)) for _ in range(500)],
        "copies": [(1.0, 1.0)] * 300 + [(2.0, float(i)) for i in range(9)],
        "same": [(3.0, -0.0)] * 20 + [(3.0, 0.0)] * 20,
        "tiny": [(1.0, 2.0), (5.0, 5.0)],
        "six": [(float(i * i), 0.0) for i in range(6)],
        "line": [(2.0**i, 0.0) for i in range(40)],
    }
    rows = [(name, x, y) for name, points in sets.items() for x, y in points]
    table = spark.createDataFrame(rows, "set string, x double, y double")
    got = {(r.set, r.one_in): (r.n_points, r.target, r.d, r.outliers) for r in outlier_radii(table, ["set"], 5, [100, 20, 3]).collect()}
    want = {(name, share): _expected(points, 5, share) for name, points in sets.items() for share in (100, 20, 3)}
    assert {k: v for k, v in got.items() if v != want[k]} == {} and got.keys() == want.keys()
    assert outlier_radii(table.limit(0), ["set"], 5, [20]).count() == 0
