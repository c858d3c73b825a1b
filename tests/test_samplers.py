"""Seeded samplers against sequential models, and the deterministic bounded estimate."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rarity.operators import frequent as fq
from rarity.operators.summaries import misra_gries_frequent
from rarity.sources import feeds as fsrc
from rarity.sources.events import event_items
from tests import brute


def _feed_lines(spark, seed=1):
    """Made-up feed: skewed items, gaps in seq, copies, late lines and malformed lines."""
    rnd = random.Random(seed)
    rows = []
    t0 = dt.datetime(2026, 3, 1)
    for feed in (1, 2):
        for k in range(600 if feed == 1 else 250):
            seq = 3 * k + rnd.randint(0, 1)
            item = 7 if rnd.random() < 0.2 else rnd.choice([1, 2, 3, 5, 8, 13, 21]) if rnd.random() < 0.5 else rnd.randint(100, 400)
            recv = t0 + dt.timedelta(seconds=seq + (rnd.randint(50, 500) if rnd.random() < 0.03 else 0))
            line = str(item) if rnd.random() > 0.02 else "bad"
            rows.append((feed, seq, recv, line))
            if rnd.random() < 0.03:
                rows.append((feed, seq, recv + dt.timedelta(seconds=30), line))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "feed_id long, seq long, received_at timestamp_ntz, line string"), rows


def _streams(rows):
    first = {}
    for feed, seq, _, line in rows:
        first[(feed, seq)] = line
    out = {}
    for (feed, seq), line in sorted(first.items()):
        if line.strip().lstrip("+-").isdigit():
            out.setdefault(feed, []).append((seq, int(line)))
    return out


PARAMS = dict(phi=0.06, eps=0.03, delta=0.1)


def test_reservoir_and_sticky_match_sequential_models(spark):
    lines, rows = _feed_lines(spark)
    items = fsrc.feed_items(lines)
    streams = _streams(rows)
    n_of = {f: len(s) * 4 // 5 for f, s in streams.items()}
    ns = spark.createDataFrame(list(n_of.items()), "feed_id long, n long")
    pre = fq.prefix(fq.with_params(items.join(ns, "feed_id"), seed=F.lit(42).cast("long"), **PARAMS))
    res = fq.reservoir_sample(pre, ["feed_id"]).collect()
    table = fq.sticky_counts(pre, ["feed_id"]).collect()
    for feed, stream in streams.items():
        n = n_of[feed]
        want = brute.reservoir(stream[:n], 0.06, 42)
        got = {r["slot"]: (r["seq"], r["pos"], r["item"]) for r in res if r["feed_id"] == feed}
        assert got == want
        want_sticky = brute.sticky(stream, n, 0.06, 0.03, 0.1, 42)
        got_sticky = {r["item"]: (r["first_seq"], r["est_freq"]) for r in table if r["feed_id"] == feed}
        assert got_sticky == want_sticky


def test_weighted_rows_match_expanded_rows(spark):
    """Repeated (seq, item) rows merged into weights give the answers of the expanded stream."""
    rnd = random.Random(5)
    # Made-up events: repeated ids, some with several values.
    ev = []
    for k in range(400):
        for _ in range(rnd.choice([1, 1, 1, 2, 3, 9])):
            ev.append((k, float(rnd.choice([1, 2, 15, 71, 300]) + rnd.random())))
    events = spark.createDataFrame(ev, "event_id long, value double")
    stream = sorted((e, int(v // 10)) for e, v in ev)
    n = len(stream) * 4 // 5
    items = event_items(events).withColumn("feed_id", F.lit(1).cast("long"))
    pre = fq.prefix(fq.with_params(items, n=n, seed=F.lit(42).cast("long"), **PARAMS), weighted=True)
    res = fq.reservoir_sample(pre, ["feed_id"], weighted=True).collect()
    assert {r["slot"]: (r["seq"], r["pos"], r["item"]) for r in res} == brute.reservoir(stream[:n], 0.06, 42)
    table = fq.sticky_counts(pre, ["feed_id"], weighted=True).collect()
    assert {r["item"]: (r["first_seq"], r["est_freq"]) for r in table} == brute.sticky(stream, n, 0.06, 0.03, 0.1, 42)
    counts = {r["item"]: r["freq"] for r in fq.item_counts(pre, ["feed_id"], weighted=True).collect()}
    want = {}
    for _, item in stream[:n]:
        want[item] = want.get(item, 0) + 1
    assert counts == want


def test_bounded_estimate_keeps_its_guarantees(spark):
    lines, rows = _feed_lines(spark, seed=9)
    items = fsrc.feed_items(lines).repartition(7)
    streams = _streams(rows)
    n_of = {f: len(s) * 4 // 5 for f, s in streams.items()}
    ns = spark.createDataFrame(list(n_of.items()), "feed_id long, n long")
    phi, eps = 0.05, 0.02
    pre = fq.prefix(fq.with_params(items.join(ns, "feed_id"), phi=phi, eps=eps, delta=0.1, seed=F.lit(1).cast("long")))
    got = misra_gries_frequent(pre, ["feed_id"]).collect()
    for feed, stream in streams.items():
        n = n_of[feed]
        freq = {}
        for _, item in stream[:n]:
            freq[item] = freq.get(item, 0) + 1
        est = {r["item"]: r["est_freq"] for r in got if r["feed_id"] == feed}
        for item, e in est.items():
            assert freq[item] >= (phi - eps) * n
            assert freq[item] - eps * n <= e <= freq[item]
        for item, f in freq.items():
            if f >= phi * n:
                assert item in est
