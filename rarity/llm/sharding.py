"""Reproducible shuffling and sharding by a keyed permutation of row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarity.llm.ranks import with_row_number

ROUNDS = 6
# A walk is long enough once the chance that it is cut short is below 2**-WALK_BITS.
WALK_BITS = 128


def _halves(n: int) -> tuple[int, int]:
    """Moduli (a, b) of the two halves: the smallest near-square with a * b >= n."""
    a = max(1, math.isqrt(max(n, 1) - 1) + 1)
    return a, max(1, -(-n // a))


def _walk_steps(n: int) -> int:
    """How often a value outside 0..n-1 may have to be permuted again."""
    a, b = _halves(n)
    outside = a * b - max(n, 1)
    if outside == 0:
        return 1
    chance = outside / (a * b)
    return min(outside + 1, math.ceil(WALK_BITS / -math.log2(chance)) + 1)


def _feistel(value: Column, n: int, seed: int, inverse: bool) -> Column:
    """One pass of a Feistel network over 0..a*b-1, whose halves are added to modulo a and b."""
    a, b = _halves(n)
    sign = -1 if inverse else 1

    def one_round(pair: Column, k: Column) -> Column:
        left, right = pair["l"], pair["r"]
        to_left = F.pmod(left + sign * F.pmod(F.xxhash64(F.lit(seed), k, right), F.lit(a)), F.lit(a))
        to_right = F.pmod(right + sign * F.pmod(F.xxhash64(F.lit(seed), k, left), F.lit(b)), F.lit(b))
        return F.when(k % 2 == 0, F.struct(to_left.alias("l"), right.alias("r"))).otherwise(
            F.struct(left.alias("l"), to_right.alias("r"))
        )

    rounds = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    start = F.struct(F.floor(value / b).cast("long").alias("l"), F.pmod(value, F.lit(b)).alias("r"))
    return F.aggregate(
        F.array(*[F.lit(k) for k in rounds]), start, one_round, lambda pair: pair["l"] * b + pair["r"]
    )


def permuted(row_number: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """The place of row ``row_number`` (0..n-1) in a seeded shuffle of n rows, or back.

    The network permutes a range slightly larger than n; a value that falls
    outside 0..n-1 is permuted again until it is inside (cycle walking), which
    keeps the map one-to-one.  The two directions undo each other, so a row's
    place, and the row at a place, are both computed without looking at the data.
    """
    steps = F.sequence(F.lit(1), F.lit(_walk_steps(n)))
    first = _feistel(row_number.cast("long"), n, seed, inverse)
    return F.aggregate(
        steps, first, lambda v, _: F.when(v < n, v).otherwise(_feistel(v, n, seed, inverse)),
        lambda v: F.when(v < n, v).otherwise(F.raise_error(F.lit("cycle walk cut short")).cast("long")),
    )


def shard_rows(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Adds ``row_number``, ``shard`` and ``slot``: shuffled shards whose sizes differ by one at most.

    Rows are numbered by ``key`` (ties by the other columns, in order, so that repeated
    rows are interchangeable; nulls come first).  The shuffled place p of a row
    gives shard ``p mod shards`` and slot ``p div shards``, gapless from 0.  An
    empty table gives no rows.  ``rows`` should hold only the columns needed to
    load a shard later: they are all moved once.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    order = [F.col(key), *[F.col(c) for c in rows.columns if c != key]]
    numbered = with_row_number(rows, order, "row_number")
    n = numbered.count()
    place = permuted(F.col("row_number"), n, seed)
    return (
        numbered.withColumn("_place", place)
        .withColumns({"shard": F.pmod("_place", F.lit(shards)).cast("int"),
                      "slot": F.floor(F.col("_place") / shards).cast("long")})
        .drop("_place")
    )
