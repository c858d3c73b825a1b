"""Embedding links and link components against brute force."""

import numpy as np

from rarity.llm.components import connected_components
from rarity.llm.vectors import near_duplicates


def test_links_equal_brute_force_with_odd_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    rows = [(i, (base[i % 60] + rng.normal(size=32) * 0.05).tolist(), i % 2) for i in range(300)]
    rows += [(400, rows[0][1], 0), (401, rows[0][1], None), (402, None, 0), (403, [0.0] * 32, 0),
             (404, [float("nan")] * 32, 0), (405, [1.0, None], 0), (406, [1.0, 2.0], 0), (407, [], 0)]
    got = near_duplicates(spark.createDataFrame(rows, "v long, e array<double>, g int"), "v", "e", "g", 0.93).collect()
    found = {r.id: (r.n_links, r.component) for r in got}
    assert len(got) == len(rows) and all(found[i] == (0, i) for i in range(401, 408))
    full = [r for r in rows if r[0] <= 400]
    unit = np.array([r[1] for r in full])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    group = np.array([r[2] for r in full])
    links = (unit @ unit.T >= 0.93) & (group[:, None] == group[None, :])
    expected = links.sum(axis=1) - 1
    counted = np.array([found[r[0]][0] for r in full])
    assert (counted <= expected).all() and counted.sum() >= 0.9 * expected.sum()


def test_an_id_in_two_groups_links_within_each(spark):
    rng = np.random.default_rng(3)
    one, other = np.eye(16)[0], np.eye(16)[1]
    near = [(one + rng.normal(size=16) * 0.01).tolist() for _ in range(4)]
    rows = [(1, one.tolist(), 0), (1, other.tolist(), 1), (5, near[0], 0), (6, near[1], 0), (7, near[2], 1)]
    got = near_duplicates(spark.createDataFrame(rows, "v long, e array<double>, g int"), "v", "e", "g", 0.93).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1), (1, 2, 1), (5, 2, 1), (6, 2, 1), (7, 0, 7)]
    none = spark.createDataFrame([], "v long, e array<double>, g int")
    assert near_duplicates(none, "v", "e", "g", 0.93).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(12)] + [(50, i) for i in range(51, 80)] + [(79, 90), (95, 95)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {i: 0 for i in range(13)} | {i: 50 for i in [*range(50, 80), 90]}
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)
