"""Exact ball sizes and (d, m)-outliers.

ball_size(p) counts the points q of the same key with sqrt(dx*dx + dy*dy) < d,
p itself included.  A bare distance predicate plans as a nested-loop join, and
an equi-join on buckets compares every pair inside a dense bucket.  Where all
points are asked for, they are counted tile by tile (see ``all_balls``).  For a few
points the count is multi-resolution: grid cells wholly inside a point's circle add
their counts, and only cells that the circle crosses are refined, down to small cells
whose few locations are compared one by one (see ``location_balls``).
Coincident points are first merged into weighted locations.

For outliers only points that may have a small ball are probed.  Points of the
3x3 block of grid cells around a point are all within d, so a point whose block
holds more than m points cannot be an outlier.  The pruning grid is shrunk by a
relative 1e-9 so that rounding of the cell side can never make that bound wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarity.functions.grid import TWO_SQRT2, cell_index, floor_quotient
from rarity.functions.numeric import normalized_zero
from rarity.operators.joins import join_small
from rarity.operators.params import param
from rarity.session import materialize

# Relative widening of the join buckets and shrinking of the pruning cells.
_SAFETY = 1e-9
_BLOCK3 = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]


def locations(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct locations per key with their multiplicity w (-0.0 equal to 0.0)."""
    return (
        points.select(*keys, normalized_zero(F.col("x")).alias("x"), normalized_zero(F.col("y")).alias("y"))
        .groupBy(*keys, "x", "y")
        .agg(F.count("*").alias("w"))
    )


# Offsets of the 7x7 block of cells around a point's cell, without the 4 corners
# (always farther than d).  Everything closer than d lies in this block.
_BLOCK7 = [(a, b) for a in range(-3, 4) for b in range(-3, 4) if not (abs(a) == 3 and abs(b) == 3)]
_CHILDREN = [(a, b) for a in (0, 1) for b in (0, 1)]
# Finest refinement level (cell side d / (2*sqrt(2)) / 2**LEVELS) and the number of
# locations below which a crossed cell is compared point by point.
LEVELS = 5
SMALL_CELL = 48
# Outlier candidates are few, so their crossed cells may hold more locations
# before they are split: fewer levels, still a bounded number of pairs per probe.
CANDIDATE_CELL = 1024
# Locations of a tile that are counted at once, locations of a strip at least, and pairs compared at a time.
TILE_LOCATIONS = 200_000
STRIP = 32
PAIRS = 2_000_000


def _cells_at(df: DataFrame, side: Column) -> DataFrame:
    return df.withColumns({"ci": floor_quotient(F.col("x"), side), "cj": floor_quotient(F.col("y"), side)})


def location_balls(
    probe: DataFrame, build: DataFrame, keys: Sequence[str], d, small_cell: int = SMALL_CELL
) -> DataFrame:
    """For each probe location (keys, x, y, w): ball, the total weight of build locations closer than d.

    Multi-resolution counting.  Build locations are counted in grid cells of side
    d / (2*sqrt(2)) and in each of LEVELS halvings of it (cells nest exactly, as
    the side halves and the cell index is the exact floor).  A probe classifies
    the cells of the block around it against its circle: a cell wholly inside
    adds its count, a cell wholly outside is dropped, and a crossed cell either
    compares its locations one by one (when it holds at most ``small_cell`` of them
    or is at the finest level) or splits into its 4 children for the next level.
    Dense regions therefore cost cells along the circle, not pairs of points.
    Every level's classified frontier is checkpointed to the shared checkpoint
    folder, so later levels do not replay earlier ones, and the refinement stops
    at the first level where no crossed cell needs splitting; the call runs
    those jobs eagerly.  A relative margin
    of 1e-9 keeps the classification safe against rounding.
    """
    dd = param(d)
    base_side = dd / F.lit(TWO_SQRT2)
    plain = build.select(*keys, "x", "y", "w")

    start = F.explode(F.array(*[F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in _BLOCK7]))
    own = _cells_at(probe.select(*keys, "x", "y", F.col("w").alias("pw")), base_side)
    frontier = own.select(*keys, "x", "y", "pw", F.col("ci").alias("pi"), F.col("cj").alias("pj"), start.alias("o")).select(
        *keys, "x", "y", "pw", (F.col("pi") + F.col("o.a")).alias("ci"), (F.col("pj") + F.col("o.b")).alias("cj")
    )
    x, y = F.col("x"), F.col("y")
    margin = F.lit(_SAFETY) * (dd + F.abs(x) + F.abs(y))
    # Far from the origin the margin may exceed d; then no cell is surely inside.
    inner2 = F.greatest(dd - margin, F.lit(0.0)) * F.greatest(dd - margin, F.lit(0.0))
    outer2 = (dd + margin) * (dd + margin)
    children = F.explode(F.array(*[F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in _CHILDREN]))
    dx = x - F.col("qx")
    dy = y - F.col("qy")

    parts = []
    for level in range(LEVELS + 1):
        side = base_side * F.lit(0.5**level)
        cells = _cells_at(plain, side)
        counts = cells.groupBy(*keys, "ci", "cj").agg(F.sum("w").alias("size"))
        members = cells.select(*keys, "ci", "cj", F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"))
        lx, hx = F.col("ci") * side, (F.col("ci") + 1) * side
        ly, hy = F.col("cj") * side, (F.col("cj") + 1) * side
        fx = F.greatest(F.abs(x - lx), F.abs(x - hx))
        fy = F.greatest(F.abs(y - ly), F.abs(y - hy))
        nx = F.greatest(lx - x, x - hx, F.lit(0.0))
        ny = F.greatest(ly - y, y - hy, F.lit(0.0))
        kind = F.when(fx * fx + fy * fy < inner2, F.lit("in")).when(nx * nx + ny * ny >= outer2, F.lit("out")).otherwise(F.lit("ring"))
        classified = (
            frontier.withColumn("kind", kind)
            .where(F.col("kind") != "out")
            .join(counts, [*keys, "ci", "cj"])
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        seen = classified.checkpoint()
        classified.unpersist()
        parts.append(seen.where(F.col("kind") == "in").select(*keys, "x", "y", "pw", F.col("size").alias("_c")))
        ring = seen.where(F.col("kind") == "ring")
        leaf = ring if level == LEVELS else ring.where(F.col("size") <= small_cell)
        parts.append(
            leaf.select(*keys, "x", "y", "pw", "ci", "cj")
            .join(members, [*keys, "ci", "cj"])
            .where(F.sqrt(dx * dx + dy * dy) < dd)
            .select(*keys, "x", "y", "pw", F.col("qw").alias("_c"))
        )
        if level == LEVELS:
            break
        split = ring.where(F.col("size") > small_cell)
        if split.isEmpty():
            break
        frontier = split.select(*keys, "x", "y", "pw", "ci", "cj", children.alias("o")).select(
            *keys, "x", "y", "pw", (F.col("ci") * 2 + F.col("o.a")).alias("ci"), (F.col("cj") * 2 + F.col("o.b")).alias("cj")
        )
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy(*keys, "x", "y", "pw").agg(F.sum("_c").alias("ball")).withColumnRenamed("pw", "w")


def close_weights(px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, d: float) -> np.ndarray:
    """For each probe (px, py), the total weight of the locations (x, y, w) closer than d.

    The locations are cut into horizontal strips and sorted by x in each.  Of a strip, a circle surely holds
    one stretch, whose weight is a difference of running sums; only the locations near the circle's line are
    compared one by one.
    """
    total = np.zeros(len(px), dtype=np.int64)
    by_y, probes = np.argsort(y), np.argsort(py)
    strip = max(STRIP, int(len(x) ** 0.5))
    slack = _SAFETY * (d + np.abs(px) + np.abs(py))
    widest = d + slack.max(initial=0)
    for start in range(0, len(x), strip):
        inside = by_y[start:start + strip]
        low, high = y[inside[0]], y[inside[-1]]
        inside = inside[np.argsort(x[inside])]
        sx, sy, sw = x[inside], y[inside], w[inside]
        running = np.concatenate(([0], np.cumsum(sw)))
        first, last = np.searchsorted(py[probes], low - widest), np.searchsorted(py[probes], high + widest, side="right")
        step = max(1, PAIRS // strip)
        for at in range(first, last, step):
            who = probes[at:min(at + step, last)]
            cx, cy, m = px[who], py[who], slack[who]
            nearest = np.maximum(np.maximum(low - cy, cy - high), 0)
            farthest = np.maximum(np.abs(cy - low), np.abs(cy - high))
            # As products, so that even the largest coordinates give no NaN.
            least, most = np.maximum(d - m, 0), d + m
            outer = np.sqrt(np.maximum((most - nearest) * (most + nearest), 0)) + m
            inner = np.sqrt(np.maximum((least - farthest) * (least + farthest), 0))
            ends = [np.searchsorted(sx, cx - outer), np.searchsorted(sx, cx - inner), np.searchsorted(sx, cx + inner),
                    np.searchsorted(sx, cx + outer, side="right")]
            found = running[ends[2]] - running[ends[1]]
            for begin, end in (ends[:2], ends[2:]):
                n = end - begin
                probe = np.repeat(np.arange(len(who)), n)
                other = np.arange(len(probe)) + np.repeat(begin - np.cumsum(n) + n, n)
                dx, dy = cx[probe] - sx[other], cy[probe] - sy[other]
                close = np.sqrt(dx * dx + dy * dy) < d
                found += np.bincount(probe[close], weights=sw[other[close]], minlength=len(who)).astype(np.int64)
            total[who] += found
    return total


def all_balls(locs: DataFrame, keys: Sequence[str], d) -> DataFrame:
    """Every location (keys, x, y, w) with its ball, the total weight of locations closer than d.

    Space is cut into tiles of width 4d.  A location is sent to the tiles that its circle touches, two on
    average, and a tile's balls are counted there at once (``close_weights``).  Tiles of more than
    ``TILE_LOCATIONS`` are dealt into blocks whose pairs are counted apart, so no task holds a whole dense region.
    """
    keys, tile = list(keys), ["ti", "tj"]
    width, reach = param(d) * 4, param(d) * (1 + _SAFETY)
    touched = lambda c: F.sequence(F.floor((c - reach) / width), F.floor((c + reach) / width))
    sent = (
        locs.select(*keys, "x", "y", "w", param(d).alias("_d"), F.explode(touched(F.col("x"))).alias("ti"))
        .select("*", F.explode(touched(F.col("y"))).alias("tj"))
        .withColumn("own", (F.floor(F.col("x") / width) == F.col("ti")) & (F.floor(F.col("y") / width) == F.col("tj")))
    )
    # At most one tile per TILE_LOCATIONS rows, so this table is small.
    blocks = F.ceil(F.col("n") / TILE_LOCATIONS).cast("int").alias("blocks")
    large = sent.groupBy(*keys, *tile).agg(F.count("*").alias("n")).where(F.col("n") > TILE_LOCATIONS).select(*keys, *tile, blocks)
    sent = join_small(sent, large, [*keys, *tile], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    mine = F.pmod(F.xxhash64("x", "y"), F.col("blocks")).cast("int")

    def cell(probes: Column, members: Column, probe: Column, member: bool) -> Column:
        return F.struct(probes.alias("probes"), members.alias("members"), probe.alias("probe"), F.lit(member).alias("member"))

    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: o != F.col("mine"))
    block = F.col("mine")
    roles = F.concat(
        F.array(cell(block, block, F.col("own"), True)),
        F.transform(others, lambda o: cell(o, block, F.lit(False), True)),
        F.filter(F.transform(others, lambda o: cell(block, o, F.col("own"), False)), lambda r: r.probe),
    )
    dealt = sent.withColumn("mine", mine).select(*keys, "x", "y", "w", "_d", *tile, F.explode(roles).alias("r")).select("*", "r.*").drop("r")

    def count(rows: pa.Table) -> pa.Table:
        probes, members = rows.filter(rows["probe"]), rows.filter(rows["member"])
        found = np.zeros(0, dtype=np.int64)
        if len(probes):
            places = [t[c].to_numpy() for t, columns in ((probes, "xy"), (members, "xyw")) for c in columns]
            with np.errstate(over="ignore"):
                found = close_weights(*places, rows["_d"][0].as_py())
        return probes.select([*keys, "x", "y", "w"]).append_column("ball", pa.array(found))

    schema = locs.select(*keys, "x", "y", "w").schema.add("ball", "long")
    counted = dealt.groupBy(*keys, *tile, "probes", "members").applyInArrow(count, schema)
    return counted.groupBy(*keys, "x", "y", "w").agg(F.sum("ball").alias("ball"))


def ball_sizes(points: DataFrame, keys: Sequence[str], d) -> DataFrame:
    """Every point with its ball_size (all columns of ``points`` kept)."""
    return _attach(points, all_balls(materialize(locations(points, keys)), keys, d), keys)


def _attach(points: DataFrame, balls: DataFrame, keys: Sequence[str]) -> DataFrame:
    keyed = points.withColumns({"_lx": normalized_zero(F.col("x")), "_ly": normalized_zero(F.col("y"))})
    b = balls.select(*keys, F.col("x").alias("_lx"), F.col("y").alias("_ly"), F.col("ball").alias("ball_size"))
    return keyed.join(b, [*keys, "_lx", "_ly"]).drop("_lx", "_ly")


def candidate_locations(locs: DataFrame, keys: Sequence[str], d, m) -> DataFrame:
    """Locations whose safe 3x3 block holds at most m points: the only possible outliers."""
    dd = param(d) * F.lit(1.0 - _SAFETY)
    celled = locs.withColumns({"ci": cell_index(F.col("x"), dd), "cj": cell_index(F.col("y"), dd)})
    cells = celled.groupBy(*keys, "ci", "cj").agg(F.sum("w").alias("size"))
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _BLOCK3]))
    n3 = (
        cells.select(*keys, "ci", "cj", "size", offsets.alias("o"))
        .select(*keys, (F.col("ci") + F.col("o.a")).alias("ci"), (F.col("cj") + F.col("o.b")).alias("cj"), "size")
        .groupBy(*keys, "ci", "cj")
        .agg(F.sum("size").alias("n3"))
    )
    return (
        celled.join(n3, [*keys, "ci", "cj"])
        .where(F.col("n3") <= param(m))
        .select(*keys, "x", "y", "w")
    )


def exact_outliers(points: DataFrame, keys: Sequence[str], d, m) -> DataFrame:
    """Points with ball_size <= m, with their ball_size (all columns of ``points`` kept)."""
    locs = materialize(locations(points, keys))
    probe = candidate_locations(locs, keys, d, m)
    balls = location_balls(probe, locs, keys, d, CANDIDATE_CELL).where(F.col("ball") <= param(m))
    return _attach(points, balls, keys)


def exact_outlier_count(points: DataFrame, keys: Sequence[str], d, m) -> DataFrame:
    """Per key: exact_outliers, the number of points with ball_size <= m (no per-point join)."""
    locs = materialize(locations(points, keys))
    balls = location_balls(candidate_locations(locs, keys, d, m), locs, keys, d, CANDIDATE_CELL)
    return balls.where(F.col("ball") <= param(m)).groupBy(*keys).agg(F.sum("w").alias("exact_outliers"))
