"""Changes of frequent items between days, and how often positions are sampled, against plain counting."""

import datetime as dt
import hashlib

from rarity.operators import frequent as fq


def test_changes_skip_days_without_items(spark):
    first = dt.date(2026, 3, 1)
    days = {0: [7, 7, 8], 1: [7, 9], 4: [9, 9, 9, 8], 9: [7]}
    rows = [(1, first + dt.timedelta(days=d), item) for d, items in days.items() for item in items]
    rows += [(2, first, 5), (2, first + dt.timedelta(days=300), 5)]
    items = spark.createDataFrame(rows, "feed int, day date, item long")
    got = fq.frequent_item_changes(items, ["feed"], "day", 0.5).collect()
    found = {(r.feed, (r.day - first).days, r.item, r.change, r.freq, r.total) for r in got}
    assert found == {
        (1, 0, 7, "entered", 2, 3), (1, 1, 9, "entered", 1, 2), (1, 4, 7, "left", 0, 4), (1, 9, 9, "left", 0, 1),
        (1, 9, 7, "entered", 1, 1), (2, 0, 5, "entered", 1, 1),
    }
    assert fq.frequent_item_changes(items.limit(0), ["feed"], "day", 0.5).count() == 0


def _reservoir(seqs, slots, seed):
    """Positions left by the sequential algorithm."""

    def u(tag, seq):
        return int(hashlib.md5(f"{seed}:{tag}:{seq}".encode()).hexdigest()[:13], 16) / 2**52

    held = {}
    for pos, seq in enumerate(seqs):
        if pos < slots:
            held[pos] = pos
        elif u("admit", seq) <= slots / (pos + 1):
            held[int(u("slot", seq) * slots)] = pos
    return held.values()


def test_inclusion_counts_equal_sequential_reservoirs(spark):
    seqs = {1: [3 * k + 5 for k in range(300)], 2: [9, 11, 40]}
    rows = [(f, seq, pos, 0, len(s)) for f, s in seqs.items() for pos, seq in enumerate(s)]
    pre = fq.with_params(spark.createDataFrame(rows, "feed int, seq long, pos long, item long, n long"), phi=0.2, eps=0.1, delta=0.1, seed=1)
    got = {(r.feed, r.pos): (r.hits, r.expected) for r in fq.reservoir_inclusion(pre, ["feed"], 60).collect()}
    want = {(f, pos): 0 for f, s in seqs.items() for pos in range(len(s))}
    for seed in range(1, 61):
        for feed, s in seqs.items():
            for pos in _reservoir(s, 5, seed):
                want[feed, pos] += 1
    assert {k: hits for k, (hits, _) in got.items()} == want
    assert got[1, 7][1] == 60 * 5 / 300 and got[2, 0] == (60, 60.0)
