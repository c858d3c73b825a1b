"""Known figures of the event log at two scales: grid and exact outliers, k-center, frequent items."""

import os

import pytest

from rarity.plans import events

FIGURES = {
    "sf0.001": dict(
        grid=(1000, 931, 319, 645), exact=(1000, 624, 4936),
        radius={8: 166.46504634479035, 50: 54.71974555318984}, auto50=(28, 184),
        distinct=28, reservoir=[0, 1, 2, 3, 4, 6, 7, 10], sticky_size=18, sticky=list(range(10)),
    ),
    "sf0.01": dict(
        grid=(10000, 5285, 277, 1327), exact=(10000, 574, 406864),
        radius={8: 188.01680206111422, 50: 74.87534573668664}, auto50=(10, 108),
        distinct=37, reservoir=[0, 1, 2, 3, 5, 7, 8, 9, 14], sticky_size=21, sticky=list(range(9)),
        centers=[0, 9480, 7160, 3530, 9995, 3492, 6670, 177],
    ),
}


@pytest.mark.parametrize("sf", sorted(FIGURES))
def test_event_figures(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    want = FIGURES[sf]
    assert tuple(events.event_outlier_counts(spark, base).collect()[0]) == want["grid"]
    assert tuple(events.event_exact_outliers(spark, base).collect()[0]) == want["exact"]
    auto = {r["k"]: r for r in events.event_auto_radius_outliers(spark, base).collect()}
    for k, radius in want["radius"].items():
        assert auto[k]["radius"] == pytest.approx(radius, rel=1e-12)
    assert (auto[50]["sure_outliers"], auto[50]["uncertain_points"]) == want["auto50"]
    if "centers" in want:
        centers = events.event_kcenter_centers(spark, base).orderBy("rank").collect()
        assert [r["event_id"] for r in centers] == want["centers"]
    report = events.event_frequent_items_report(spark, base).collect()
    by = {}
    for r in report:
        by.setdefault(r["method"], []).append(r)
    assert by["exact"][0]["structure_size"] == want["distinct"]
    assert sorted(r["item"] for r in by["exact"]) == [0, 1, 2, 3, 4, 5]
    assert sorted(r["item"] for r in by["reservoir"]) == want["reservoir"]
    assert by["sticky"][0]["structure_size"] == want["sticky_size"]
    assert sorted(r["item"] for r in by["sticky"]) == want["sticky"]
    flags = {r["flag"] for r in by["reservoir"] + by["sticky"]}
    assert flags == {"+", "-"}
