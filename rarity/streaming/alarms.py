"""Outlier alarms over a stream of points: raised when captured, cleared by later readings.

A point raises an alarm when at most m points of its ball, itself included, were captured
no later than it (ties by point id).  Everything that can change an alarm only pushes
the point further back in that order, so a point that has lost its alarm never gets it back.  That allows
a small state beside the log of points:

* ``firsts``: the m earliest points of every grid cell.  A cell's 3x3 block lies within the
  ball of each of its points, so a point behind m others of its block has no alarm, and a
  dense cell never offers more than m points to look at.
* ``alarms``: the points that have one, each with the m+1 earliest members of its ball.

A batch compares its points with the alarms around them, and only its own few candidates
with the logged points around these.  Each batch writes its own folders and builds on the
batch before, so a batch that is replayed after a stop writes the same rows again.

Both sides of every join grow with the stream, and their files are far smaller than their rows in
memory, so the joins ask for a merge: a side that looks small enough to broadcast would pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarity.functions.grid import cell_index
from rarity.functions.numeric import squared_distance
from rarity.operators.topk import top_k
from rarity.session import materialize
from rarity.sources.points import valid_points
from rarity.streaming.storage import drop_old_versions, latest_batch, write_batch

CELL = ["set_id", "ci", "cj"]
POINT = "point_id long, set_id long, x double, y double, captured_at timestamp_ntz, ci long, cj long"
SCHEMAS = {
    "firsts": POINT,
    "alarms": f"{POINT}, ball array<struct<captured_at: timestamp_ntz, point_id: long>>",
}
ORDER = ["captured_at", "point_id"]


def _state(spark, root: str, name: str, before: int) -> DataFrame:
    path = latest_batch(spark, f"{root}/{name}", before)
    return spark.read.schema(SCHEMAS[name]).parquet(path) if path else spark.createDataFrame([], SCHEMAS[name])


def _around(points: DataFrame, reach: int) -> DataFrame:
    """Every point once for each cell at most ``reach`` cells away."""
    steps = range(-reach, reach + 1)
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in steps for b in steps]))
    moved = points.withColumnsRenamed({"ci": "own_ci", "cj": "own_cj"}).withColumn("o", offsets)
    return moved.withColumns({"ci": F.col("own_ci") + F.col("o.a"), "cj": F.col("own_cj") + F.col("o.b")}).drop("o")


def _members(probes: DataFrame, points: DataFrame, d: float) -> DataFrame:
    """Members of each probe's ball among ``points``: the probe's columns, ``at`` and ``member``."""
    others = points.select(*CELL, F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("captured_at").alias("at"), F.col("point_id").alias("member"))
    met = _around(probes, 3).join(others.hint("merge"), CELL)
    close = F.sqrt(squared_distance(F.col("x"), F.col("y"), F.col("qx"), F.col("qy"))) < F.lit(d)
    return met.where(close).drop("ci", "cj", "qx", "qy").withColumnsRenamed({"own_ci": "ci", "own_cj": "cj"})


def update_alarms(spark, root: str, batch_id: int, d: float, m: int) -> None:
    """Folds the points of batch ``batch_id`` (already in the log) into the state."""
    log = spark.read.schema(POINT).option("basePath", f"{root}/points").parquet(f"{root}/points")
    new = materialize(spark.read.schema(POINT).parquet(latest_batch(spark, f"{root}/points", batch_id + 1)))
    write_batch(top_k(_state(spark, root, "firsts", batch_id).unionByName(new), CELL, ORDER, m).drop("rank"), f"{root}/firsts", batch_id)
    firsts = _state(spark, root, "firsts", batch_id + 1)

    # New points that are among the m first of their block.
    fresh = firsts.join(new.select("point_id").hint("merge"), "point_id", "left_semi")
    earlier = F.struct("at", "member") < F.struct(F.col("captured_at").alias("at"), F.col("point_id").alias("member"))
    seen = firsts.select(*CELL, F.col("captured_at").alias("at"), F.col("point_id").alias("member"))
    behind = _around(fresh, 1).join(seen.hint("merge"), CELL).where(earlier).groupBy("point_id").agg(F.count("*").alias("n")).where(F.col("n") >= m)
    fresh = materialize(fresh.join(behind.hint("merge"), "point_id", "left_anti").select(new.columns))
    span = fresh.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("ci", "cj") for f in (F.min, F.max)]).first()
    if span["min_ci"] is not None:
        for c in ("ci", "cj"):  # reaches the Parquet scan
            log = log.where(F.col(c).between(span[f"min_{c}"] - 3, span[f"max_{c}"] + 3))

    held = _state(spark, root, "alarms", batch_id)
    known = held.select(*new.columns, F.inline("ball").alias("at", "member"))
    balls = known.unionByName(_members(held.drop("ball"), new, d)).unionByName(_members(fresh, log, d))
    listed = top_k(balls, new.columns, ["at", "member"], m + 1).groupBy(*new.columns).agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("captured_at"), F.col("member").alias("point_id")))).alias("ball")
    )
    place = F.array_position(F.col("ball.point_id"), F.col("point_id"))
    write_batch(listed.where(place.between(1, m)), f"{root}/alarms", batch_id)


def current_alarms(spark, root: str, m: int) -> DataFrame:
    """point_id, set_id, captured_at, early_ball and cleared_at of every alarm after the latest batch."""
    alarms = _state(spark, root, "alarms", 2**62)
    return alarms.select(
        "point_id", "set_id", "captured_at", F.array_position(F.col("ball.point_id"), F.col("point_id")).alias("early_ball"),
        F.get(F.col("ball.captured_at"), F.lit(m)).alias("cleared_at"),
    )


def start_alarm_stream(points_stream: DataFrame, root: str, d: float, m: int, available_now: bool = True) -> StreamingQuery:
    """Starts the job, or resumes the one that ``root`` belongs to; every batch publishes the alarms anew."""
    spark, written = points_stream.sparkSession, set()

    def update(batch: DataFrame, batch_id: int) -> None:
        cells = {"ci": cell_index(F.col("x"), d), "cj": cell_index(F.col("y"), d)}
        points = valid_points(batch).select("point_id", "set_id", "x", "y", "captured_at").withColumns(cells)
        write_batch(points.sortWithinPartitions(*CELL), f"{root}/points", batch_id)
        update_alarms(spark, root, batch_id, d, m)
        drop_old_versions(spark, root, ["firsts", "alarms"], batch_id, written)

    writer = points_stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
