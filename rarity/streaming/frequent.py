"""Frequent-item state per job run, kept current over a stream of raw feed lines.

Lines arrive in receipt order, some late (after lines with a larger seq) and
some twice.  Positions are seq order, so a late line moves every later item of
its feed by one place.  The job keeps, per run, the exact item counts, the
admitted reservoir rows and the sticky table, and updates them from the *tail*
of each touched feed only:

* positions only grow, so once a feed has all the items that its longest run asks
  for, later lines past the last of these are logged but change nothing (``seen``
  holds the number of items up to there, and that ``last`` seq);
* the new items of a batch are its arrivals not seen before (a re-delivery is
  dropped); s* is the smallest new seq of a feed;
* items before s* keep their positions; their number P0 is the feed's item
  count so far minus the earlier items at or after s*, which are read from the
  raw line log with a seq filter that reaches the Parquet scan;
* the tail (earlier items at or after s*, plus the new ones) is renumbered from
  P0; a run whose n is at most P0 does not change;
* counts: previous counts minus the old tail plus the new tail (within n);
* reservoir: admitted rows before s* are kept, tail rows are admitted again
  with their new positions, and each slot keeps its largest position;
* sticky: an item admitted before s* keeps its admission and has its tail
  occurrences replaced; every other item is decided by the new tail alone (the
  coin depends only on seq, so no earlier occurrence of it was admitted).

For streams in receipt order the tail is the recent lateness window, so the
work per batch follows the batch, not the whole stream.  Each batch writes its
outputs to its own folders and reads the previous batch's state, so a replayed
batch rewrites the same rows: a restart neither loses nor double counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rarity.functions.hashing import seeded_uniform
from rarity.operators import frequent as fq
from rarity.operators.joins import join_small
from rarity.operators.numbering import number_by
from rarity.session import materialize
from rarity.sources import feeds as fsrc
from rarity.streaming.storage import batch_path, drop_old_versions, latest_batch, write_batch

KEYS = ["run_id"]
TABLES = ["counts", "reservoir", "sticky"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_L, _D = T.LongType(), T.DoubleType()
_PARAMS = [("run_id", _L), ("n", _L), ("phi", _D), ("eps", _D), ("delta", _D), ("seed", _L)]
SCHEMAS = {
    "counts": _schema(*_PARAMS, ("item", _L), ("freq", _L)),
    "admitted": _schema(*_PARAMS, ("slot", _L), ("seq", _L), ("pos", _L), ("item", _L)),
    "sticky": _schema(*_PARAMS, ("item", _L), ("first_seq", _L), ("est_freq", _L)),
    "seen": _schema(("feed_id", _L), ("items", _L), ("last", _L)),
}
GK = ["run_id", *fq.PARAMS]


def run_state_tables(lines: DataFrame, runs: DataFrame) -> dict[str, DataFrame]:
    """The three state tables of every run over ``lines`` (batch computation)."""
    items = join_small(fsrc.feed_items(lines), runs, ["feed_id"])
    pre = fq.prefix(items)
    return {
        "counts": fq.item_counts(pre, KEYS),
        "reservoir": fq.reservoir_sample(pre, KEYS),
        "sticky": fq.sticky_counts(pre, KEYS),
    }


def _admitted(rows: DataFrame) -> DataFrame:
    """Reservoir candidates among prefix rows: the first s positions and the admitted later ones."""
    s = fq.reservoir_slots()
    sd = s.cast("double")
    u_admit = seeded_uniform(F.col("seed"), "admit", F.col("seq"))
    u_slot = seeded_uniform(F.col("seed"), "slot", F.col("seq"))
    slot = F.when(F.col("pos") < s, F.col("pos")).otherwise(F.floor(u_slot * sd).cast("long"))
    keep = (F.col("pos") < s) | (u_admit <= sd / (F.col("pos") + 1).cast("double"))
    return rows.where(keep).select(*GK, slot.alias("slot"), "seq", "pos", "item")


def _reservoir(admitted: DataFrame) -> DataFrame:
    return (
        admitted.groupBy(*GK, "slot")
        .agg(F.max_by(F.struct("seq", "pos", "item"), F.col("pos")).alias("r"))
        .select(*GK, F.col("slot").cast("int").alias("slot"), "r.seq", "r.pos", "r.item")
    )


def _read_state(spark, root: str, name: str, before: int) -> DataFrame:
    folder = f"{root}/state/{name}"
    path = latest_batch(spark, folder, before)
    if path is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _tail(spark, log: str, batch_id: int, feeds: DataFrame) -> DataFrame:
    """feed_id, seq, item and ``old`` of the batch's items and of the earlier ones at or after its first line of their feed.

    Lines past the last item that a run can use are left out before anything is shuffled.
    """
    def useful(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(feeds.select("feed_id", "last")), "feed_id").where("last IS NULL OR seq <= last")

    lines = useful(spark.read.parquet(batch_path(log, batch_id))).select("feed_id", "seq", "line", F.lit(False).alias("old"))
    if batch_id > 0:
        # Feeds count at their own pace, so each has its own first line.
        lows = materialize(lines.groupBy("feed_id").agg(F.min("seq").alias("low")))
        lowest = lows.agg(F.min("low")).first()[0]
        earlier = spark.read.parquet(log).where((F.col("batch").cast("long") < batch_id) & (F.col("seq") >= F.lit(lowest)))
        earlier = useful(earlier).join(F.broadcast(lows), "feed_id").where("seq >= low")
        lines = lines.unionByName(earlier.select("feed_id", "seq", "line", F.lit(True).alias("old")))
    known = F.min(F.when(F.col("old"), F.col("line")))
    arrived = lines.groupBy("feed_id", "seq").agg(F.coalesce(known, F.min("line")).alias("line"), F.max("old").alias("old"))
    return fsrc.classify_arrivals(arrived).where(F.col("reason").isNull()).select("feed_id", "seq", "item", "old")


def update_state(spark, root: str, batch_id: int, runs: DataFrame) -> None:
    """Folds the lines of batch ``batch_id`` (already in the log) into the run state."""
    most = runs.groupBy("feed_id").agg(F.max("n").alias("most"))
    feeds = materialize(most.join(_read_state(spark, root, "seen", batch_id), "feed_id", "left"))
    tail = materialize(_tail(spark, f"{root}/log", batch_id, feeds))
    starts = tail.where("NOT old").groupBy("feed_id").agg(F.min("seq").alias("s_star"))
    sizes = tail.join(F.broadcast(starts), "feed_id").where("seq >= s_star").groupBy("feed_id", "s_star").agg(
        F.count("*").alias("k"), F.count_if("old").alias("k_old")
    )
    base = materialize(
        feeds.select("feed_id", "most", F.coalesce("items", F.lit(0)).alias("items")).join(sizes, "feed_id")
        .select("feed_id", "most", "s_star", "k", (F.col("items") - F.col("k_old")).alias("p0"))
    )

    def placed(items: DataFrame) -> DataFrame:
        rows = items.join(F.broadcast(base), "feed_id").where("seq >= s_star")
        numbered = number_by(rows, ["feed_id"], "seq", pos_col="rank").withColumn("pos", F.col("p0") + F.col("rank"))
        return numbered.where("pos < most").select("feed_id", "seq", "pos", "item", "most")

    def per_run(items: DataFrame) -> DataFrame:
        return join_small(items.drop("most"), runs, ["feed_id"]).where(F.col("pos") < F.col("n"))

    new_tail = materialize(placed(tail.drop("old")))
    new_pre, old_pre = per_run(new_tail), per_run(placed(tail.where("old").drop("old")))
    ends = new_tail.where("pos = most - 1").select("feed_id", F.col("seq").alias("end"))
    seen_new = feeds.join(base.select("feed_id", (F.col("p0") + F.col("k")).alias("total")), "feed_id", "left").join(ends, "feed_id", "left").select(
        "feed_id", F.least("most", F.coalesce("total", "items", F.lit(0))).alias("items"), F.coalesce("end", "last").alias("last")
    )
    touched = join_small(base.select("feed_id", "s_star"), runs.select("run_id", "feed_id"), ["feed_id"]).select(
        "run_id", "s_star"
    )

    counts_prev = _read_state(spark, root, "counts", batch_id)
    delta = materialize(
        new_pre.groupBy(*GK, "item").agg(F.count("*").alias("d"))
        .unionByName(old_pre.groupBy(*GK, "item").agg((-F.count("*")).alias("d")))
        .groupBy(*GK, "item").agg(F.sum("d").alias("d")).where("d <> 0")
    )
    counts = (
        counts_prev.select(*GK, "item", F.col("freq").alias("d"))
        .unionByName(delta)
        .groupBy(*GK, "item")
        .agg(F.sum("d").cast("long").alias("freq"))
        .where(F.col("freq") > 0)
    )

    admitted_prev = _read_state(spark, root, "admitted", batch_id)
    admitted = (
        admitted_prev.join(touched, "run_id", "left")
        .where(F.col("s_star").isNull() | (F.col("seq") < F.col("s_star")))
        .drop("s_star")
        .unionByName(_admitted(new_pre))
    )

    sticky_prev = _read_state(spark, root, "sticky", batch_id).join(touched, "run_id", "left")
    kept = sticky_prev.where(F.col("s_star").isNull() | (F.col("first_seq") < F.col("s_star"))).drop("s_star")
    kept = materialize(kept.join(delta, [*GK, "item"], "left").select(
        *GK, "item", "first_seq", (F.col("est_freq") + F.coalesce("d", F.lit(0))).cast("long").alias("est_freq")
    ))
    fresh_pre = join_small(new_pre, kept.select(*GK, "item"), [*GK, "item"], "left_anti")
    redone = fq.sticky_counts(fresh_pre, KEYS).select(*GK, "item", "first_seq", "est_freq")
    sticky = kept.unionByName(redone)

    write_batch(seen_new, f"{root}/state/seen", batch_id)
    write_batch(counts, f"{root}/state/counts", batch_id)
    admitted_out = f"{root}/state/admitted"
    write_batch(admitted, admitted_out, batch_id)
    stored = spark.read.schema(SCHEMAS["admitted"]).parquet(batch_path(admitted_out, batch_id))
    write_batch(_reservoir(stored), f"{root}/state/reservoir", batch_id)
    write_batch(sticky, f"{root}/state/sticky", batch_id)


def _new_errors(lines: DataFrame, quarantine: str, batch_id: int) -> DataFrame:
    """Malformed arrivals of a batch that no earlier batch has listed."""
    malformed = fsrc.classify_arrivals(lines).where(F.col("reason").isNotNull()).select("feed_id", "seq").distinct()
    errors = materialize(fsrc.feed_line_errors(join_small(lines, materialize(malformed), ["feed_id", "seq"], "left_semi")))
    low, high = errors.agg(F.min("seq"), F.max("seq")).first()
    if low is None or batch_id == 0:
        return errors
    listed = lines.sparkSession.read.schema("feed_id long, seq long, batch long").parquet(quarantine)
    listed = listed.where((F.col("batch") < batch_id) & F.col("seq").between(low, high))
    return errors.join(listed.select("feed_id", "seq"), ["feed_id", "seq"], "left_anti")


def start_frequent_stream(
    lines_stream: DataFrame, runs: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the job; ``runs`` holds run_id, feed_id, n, phi, eps, delta, seed of the valid runs.

    Outputs below ``root``: ``log`` (raw lines), ``quarantine`` (malformed
    arrivals of each batch) and ``state/<table>`` for counts, reservoir, sticky
    (plus the admitted reservoir rows and per-feed item counts it builds on).
    """
    spark = lines_stream.sparkSession
    runs_rows = runs.collect()
    runs_schema = runs.schema
    written: set[int] = set()

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("feed_id", "seq", "received_at", "line"), f"{root}/log", batch_id)
        lines = spark.read.parquet(batch_path(f"{root}/log", batch_id))
        write_batch(_new_errors(lines, f"{root}/quarantine", batch_id), f"{root}/quarantine", batch_id)
        update_state(spark, root, batch_id, spark.createDataFrame(runs_rows, runs_schema))
        drop_old_versions(spark, f"{root}/state", list(SCHEMAS) + ["reservoir"], batch_id, written)

    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
