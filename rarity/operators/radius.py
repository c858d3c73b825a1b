"""The distance to the m-th nearest neighbour, and the radius that leaves a wanted share of outliers.

A point is an outlier at radius d while its ball (the points strictly closer than d,
itself included) holds at most m points, that is, as long as d does not exceed its
*reach*: the distance of the (m+1)-th closest point, itself being the first.  So the
largest radius with t outliers is the t-th largest reach.

Space is cut into square cells whose width falls to a quarter from level to level.  Two
facts about a cell's 3x3 block keep the work small:

* a point whose block of width-s cells holds at most m points has a reach above s, so
  the first level where enough points do gives a lower bound of the answer;
* a point with such a reach has at most m points in a block narrow enough to lie within it,
  so only the points that do need their exact reach.

For these, the search starts at the ring of cells around them that is sure to hold m+1 points
and descends: per point, cells farther than m+1 points are known to be drop out, the rest
split.  A dense region next to a point thus shrinks to its nearest corner, and no two dense
cells are ever compared point by point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarity.functions.grid import TWO_SQRT2
from rarity.functions.numeric import squared_distance
from rarity.operators.joins import join_small
from rarity.operators.neighbors import locations
from rarity.operators.numbering import number_rows
from rarity.session import materialize

# Levels whose cells are counted in one job while the lower bound is sought, and the finest level.
LEVELS_AT_ONCE = 3
FINEST = 24
# Points are compared once a search is left with so many locations on average, and no cell holds more than so many.
PAIRS = 96
LARGEST_CELL = 1024
# Widths between those of two levels that are tried to raise the lower bound.
BETWEEN = [1.0, 1.4, 2.0, 2.8]
# Relative allowance for rounding when distances to cells are compared.
_SAFETY = 1e-9
_FRAME = ["x0", "y0", "unit"]


def _offsets(low: int, high: int) -> Column:
    pairs = [F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a in range(low, high) for b in range(low, high)]
    return F.explode(F.array(*pairs))


def _width(level: Column) -> Column:
    return F.col("unit") / F.pow(F.lit(4.0), level)


def _celled(rows: DataFrame, width: Column) -> DataFrame:
    """Adds the cell (ci, cj) of each location in a grid of the given width."""
    return rows.withColumns({"ci": F.floor((F.col("x") - F.col("x0")) / width), "cj": F.floor((F.col("y") - F.col("y0")) / width)})


def _block_sizes(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells with ``near``, the number of points in their 3x3 block."""
    own = (F.col("o.a") == 0) & (F.col("o.b") == 0)
    return (
        cells.select(*keys, "ci", "cj", "size", _offsets(-1, 2).alias("o"))
        .groupBy(*keys, (F.col("ci") + F.col("o.a")).alias("ci"), (F.col("cj") + F.col("o.b")).alias("cj"))
        .agg(F.sum("size").alias("near"), F.sum(F.when(own, F.col("size"))).alias("size"))
        .where("size IS NOT NULL")
    )


def with_frame(locs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: n_points and the frame of its grid, x0, y0 and unit."""
    spread = F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    # A power of four at least as wide as the set, so that cells of all levels nest exactly.
    unit = F.when(spread > 0, F.pow(F.lit(4.0), F.ceil(F.log2(spread) / 2) + 1)).otherwise(1.0)
    return locs.groupBy(*keys).agg(
        F.sum("w").alias("n_points"), F.min("x").alias("x0"), F.min("y").alias("y0"), unit.alias("unit")
    )


def reaches(probes: DataFrame, locs: DataFrame, keys: Sequence[str], m: int, label: str | None = None) -> DataFrame:
    """Adds ``reach`` to probe locations: the distance of the (m+1)-th closest point of ``locs``.

    Both tables hold keys, x, y, w and the frame x0, y0, unit of the key's grid; probes also ``start``, a level
    at which their 3x3 block holds more than m points (0 will always do).  With ``label``, a column of
    ``locs``, that location's label is added too, the smallest one if several are as close.
    Probes of keys with at most m points are left out.
    """
    me = [*keys, "x", "y"]
    placed = materialize(probes.select(*me, "w", "start", *_FRAME))
    *levels, probes = placed.agg(F.min("start"), F.max("start"), F.count("*")).first()
    if levels[0] is None:
        nothing = placed.withColumn("reach", F.lit(None).cast("double"))
        return nothing.withColumn(label, F.lit(None).cast(locs.schema[label].dataType)) if label else nothing
    px, py = F.col("x") - F.col("x0"), F.col("y") - F.col("y0")
    frontier = None
    level = levels[0]
    while True:
        side = F.col("unit") / F.lit(4.0**level)
        begun = _celled(placed.where(F.col("start") == level), side).select(
            *me, *_FRAME, F.lit(float("inf")).alias("bound"), "ci", "cj", _offsets(-3, 4).alias("o")
        ).select(*me, *_FRAME, "bound", (F.col("ci") + F.col("o.a")).alias("ci"), (F.col("cj") + F.col("o.b")).alias("cj"))
        frontier = begun if frontier is None else frontier.unionByName(begun)
        lx, ly = F.col("ci") * side, F.col("cj") * side
        dx, dy = F.greatest(lx - px, px - lx - side, F.lit(0.0)), F.greatest(ly - py, py - ly - side, F.lit(0.0))
        fx, fy = F.greatest(px - lx, lx + side - px), F.greatest(py - ly, ly + side - py)
        slack = F.lit(_SAFETY) * (F.abs("x") + F.abs("y") + F.col("unit") / F.lit(4.0**level))
        sized = _celled(locs, side).groupBy(*keys, "ci", "cj").agg(F.sum("w").alias("size"), F.count("*").alias("places"))
        seen = (
            frontier.withColumns({"nearest": F.sqrt(dx * dx + dy * dy), "farthest": F.sqrt(fx * fx + fy * fy) + slack})
            .where(F.col("nearest") <= F.col("bound") + slack).join(sized, [*keys, "ci", "cj"])
        )
        # The cells that end first hold m+1 points within the farthest corner of the last of them.
        by_end = Window.partitionBy(*me).orderBy("farthest").rowsBetween(Window.unboundedPreceding, 0)
        full = F.when(F.sum("size").over(by_end) > m, F.col("farthest"))
        seen = seen.withColumn("full", full).withColumn("bound", F.least("bound", F.min("full").over(Window.partitionBy(*me))))
        frontier = materialize(seen.where(F.col("nearest") <= F.col("bound") + slack).select(*me, *_FRAME, "bound", "ci", "cj", "places"))
        pairs, largest = frontier.agg(F.sum("places"), F.max("places")).first()
        if level >= levels[1] and (level >= FINEST or (pairs <= PAIRS * probes and largest <= LARGEST_CELL)):
            break
        frontier = frontier.select(*me, *_FRAME, "bound", "ci", "cj", _offsets(0, 4).alias("o")).select(
            *me, *_FRAME, "bound", (F.col("ci") * 4 + F.col("o.a")).alias("ci"), (F.col("cj") * 4 + F.col("o.b")).alias("cj")
        )
        level += 1
    tag = F.col(label) if label else F.lit(None)
    members = _celled(locs, side).select(
        *keys, "ci", "cj", F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"), tag.alias("tag")
    )
    away = squared_distance(F.col("x"), F.col("y"), F.col("qx"), F.col("qy"))
    met = frontier.join(members, [*keys, "ci", "cj"]).withColumn("away", away)
    closest = Window.partitionBy(*me).orderBy("away", "tag").rowsBetween(Window.unboundedPreceding, 0)
    held = met.withColumn("held", F.sum("qw").over(closest)).where(F.col("held") > m)
    found = held.groupBy(*me).agg(F.min(F.struct("away", "tag")).alias("last"))
    found = found.select(*me, F.sqrt("last.away").alias("reach"), *([F.col("last.tag").alias(label)] if label else []))
    return placed.join(found, me)


def outlier_radii(points: DataFrame, keys: Sequence[str], m: int, shares: Sequence[int]) -> DataFrame:
    """Per key and share (``one_in``): the largest radius at which one point in so many is an outlier.

    Returns keys, one_in, n_points, target (n_points / one_in, rounded up), d and outliers (at that d; above
    the target only through ties).  Keys of at most m points have outliers at every radius: d is null.
    Where too many points share their place with m others, no positive radius will do: d is 0.
    """
    keys = list(keys)
    locs = locations(points, keys)
    locs = materialize(locs)
    loose = locs.groupBy(*keys).agg(F.sum(F.when(F.col("w") <= m, F.col("w")).otherwise(0)).alias("loose"))
    sets = materialize(with_frame(locs, keys).join(loose, keys))
    targets = {share: F.ceil(F.col("n_points") / share).cast("long") for share in shares}
    goal = F.greatest(F.lit(0), *[F.when(t <= F.col("loose"), t).otherwise(0) for t in targets.values()])
    wanted = sets.withColumn("goal", goal).where((F.col("n_points") > m) & (F.col("goal") > 0))
    framed = materialize(join_small(locs, wanted.select(*keys, *_FRAME), keys))

    # The first level where enough points have at most m points around them.
    open_sets, sparse, reached, level = wanted.select(*keys, "goal"), None, None, 0
    while level < FINEST and not open_sets.isEmpty():
        last = min(level + LEVELS_AT_ONCE, FINEST)
        levels = F.explode(F.array(*[F.lit(i) for i in range(level, last)])).alias("level")
        rows = _celled(join_small(framed, open_sets.select(*keys), keys).select("*", levels), _width(F.col("level")))
        cells = rows.groupBy(*keys, "level", "ci", "cj").agg(F.sum("w").alias("size"))
        thin = materialize(_block_sizes(cells, [*keys, "level"]).where(F.col("near") <= m))
        sparse = thin if sparse is None else sparse.unionByName(thin)
        enough = thin.groupBy(*keys, "level").agg(F.sum("size").alias("size")).join(open_sets, keys).where("size >= goal")
        enough = materialize(enough.groupBy(*keys).agg(F.min("level").alias("level")))
        reached = enough if reached is None else reached.unionByName(enough)
        open_sets = materialize(open_sets.join(enough, keys, "left_anti"))
        level = last
    if reached is None:
        spans = sets.select(*keys).limit(0).withColumns({"reach": F.lit(0.0), "w": F.lit(0), "before": F.lit(0)})
    else:
        # Sets that are denser than the finest level keep all their loose points.
        depth = reached.unionByName(open_sets.select(*keys, F.lit(FINEST).alias("level")))
        leveled = join_small(framed, depth, keys)
        tried = leveled.withColumn("f", F.explode(F.array(*[F.lit(f) for f in BETWEEN])))
        cells = _celled(tried, _width(F.col("level")) * F.col("f")).groupBy(*keys, "f", "ci", "cj").agg(F.sum("w").alias("size"))
        thin = _block_sizes(cells, [*keys, "f"]).where(F.col("near") <= m).groupBy(*keys, "f").agg(F.sum("size").alias("size"))
        enough = thin.join(wanted.select(*keys, "goal"), keys).where("size >= goal").groupBy(*keys).agg(F.max("f").alias("f"))
        bounds = materialize(depth.join(enough, keys, "left").select(*keys, "level", F.coalesce("f", F.lit(1.0)).alias("f")))
        # All points of a 3x3 block of this width are closer to each other than the lower bound.
        width = _width(F.col("level")) * F.col("f") / F.lit(TWO_SQRT2 * (1 + _SAFETY))
        small = _celled(join_small(framed, bounds, keys), width)
        around = _block_sizes(small.groupBy(*keys, "ci", "cj").agg(F.sum("w").alias("size")), keys)
        near = small.join(around.select(*keys, "ci", "cj", "near"), [*keys, "ci", "cj"])
        chosen = materialize(near.where((F.col("near") <= m) | ((F.col("level") == FINEST) & (F.col("w") <= m))).drop("ci", "cj", "near", "f"))
        each = chosen.withColumnRenamed("level", "top").withColumn("level", F.explode(F.sequence(F.lit(0), F.col("top"))))
        thinned = _celled(each, _width(F.col("level"))).join(sparse.select(*keys, "level", "ci", "cj"), [*keys, "level", "ci", "cj"])
        first = thinned.groupBy(*keys, "x", "y").agg(F.min("level").alias("thin"))
        probes = chosen.join(first, [*keys, "x", "y"], "left").withColumn("start", F.coalesce(F.col("thin") - 1, F.col("level")))
        spans = reaches(probes, framed, keys, m).groupBy(*keys, "unit", "reach").agg(F.sum("w").alias("w"))
        # Positions by falling reach, in blocks of similar reaches.
        spans = number_rows(spans, keys, [F.desc("reach")], {"block": -F.floor(F.log2(F.col("reach") / F.col("unit")) * 256)},
                            weight="w", pos_col="before")
    best = [F.max(F.when(F.col("before") + F.col("w") >= F.col(f"t{s}"), F.struct("reach", (F.col("before") + F.col("w")).alias("n")))).alias(f"d{s}")
            for s in shares]
    aims = sets.select(*keys, "n_points", "loose", *[t.alias(f"t{s}") for s, t in targets.items()])
    found = join_small(spans, aims, keys).groupBy(*keys).agg(*best)
    choices = F.explode(F.array(*[F.struct(F.lit(s).alias("one_in"), F.col(f"t{s}").alias("target"), F.col(f"d{s}").alias("best")) for s in shares]))
    rows = aims.join(found, keys, "left").select(*keys, "n_points", "loose", choices.alias("c")).select(*keys, "n_points", "loose", "c.*")
    possible = F.col("target") <= F.col("loose")
    return rows.select(
        *keys, "one_in", "n_points", "target",
        F.when(F.col("n_points") > m, F.when(possible, F.col("best.reach")).otherwise(0.0)).alias("d"),
        F.when((F.col("n_points") > m) & possible, F.col("best.n")).otherwise(F.col("n_points")).cast("long").alias("outliers"),
    )
