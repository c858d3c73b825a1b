"""Block-wise numbering gives the same positions as a plain sort, with and without weights."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarity.operators.numbering import number_by, number_rows

rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(-50_000, 50_000), st.integers(1, 4)),
    min_size=1,
    max_size=80,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=10, deadline=None)
@given(rows, st.integers(0, 12))
def test_positions_match_a_sort(spark, data, bits):
    df = spark.createDataFrame(data, "part long, seq long, cnt long")
    blocks = {"blk": F.shiftright(F.col("seq"), bits)}
    plain = number_rows(df, ["part"], ["seq"], blocks, total_col="total").collect()
    weighted = number_rows(df, ["part"], ["seq"], blocks, weight="cnt", total_col="total").collect()
    for part in {p for p, _, _ in data}:
        ordered = sorted(r for r in data if r[0] == part)
        want_pos = {seq: i for i, (_, seq, _) in enumerate(ordered)}
        got = {r["seq"]: (r["pos"], r["total"]) for r in plain if r["part"] == part}
        assert got == {seq: (pos, len(ordered)) for seq, pos in want_pos.items()}
        running, want_w = 0, {}
        for _, seq, cnt in ordered:
            want_w[seq] = running
            running += cnt
        got_w = {r["seq"]: (r["pos"], r["total"]) for r in weighted if r["part"] == part}
        assert got_w == {seq: (pos, running) for seq, pos in want_w.items()}


def test_sparse_numbers_of_all_sizes_are_numbered_in_order(spark):
    rnd = random.Random(9)
    rows = [(k, rnd.choice([-1, 1]) * rnd.getrandbits(rnd.choice([4, 20, 40, 62])), rnd.randint(1, 3)) for k in (1, 2) for _ in range(300)]
    rows = sorted(set(rows))
    table = spark.createDataFrame(rows, "k int, seq long, cnt int")
    got = number_by(table, ["k"], "seq", ["cnt"], weight="cnt", total_col="total").collect()
    want, total = {}, {1: 0, 2: 0}
    for k, seq, cnt in rows:
        want[k, seq, cnt] = total[k]
        total[k] += cnt
    assert {(r.k, r.seq, r.cnt): r.pos for r in got} == want and all(r.total == total[r.k] for r in got)
