"""When each job run had its n items, kept current over a stream of feed lines.

A run over a feed needs its first n items in sender order, but can only count what has
come.  It may stop reading once n items are in; items of the prefix that come later are missed.

The state is two small histograms per feed, of receipt times and of sender numbers.  Batches
add their changes to them.  The n-th smallest value is found by adding up the blocks and then
looking into one block of the log; missed items are those of the log on the wrong side of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarity.operators.lateness import micros
from rarity.session import materialize
from rarity.streaming.arrivals import logged, record_changes
from rarity.streaming.storage import drop_old_versions, latest_batch, write_batch

# Receipt times are counted in blocks of 2**26 microseconds (67 seconds), sender numbers in blocks of 4,096.
BLOCKS = {"received_at": 26, "seq": 12}
COUNTS = "feed_id long, kind string, block long, n long"
REPORT = "run_id long, feed_id long, items long, stop_at timestamp_ntz, missed long"


def _block(kind: str) -> Column:
    return F.shiftright(micros(F.col("received_at")) if kind == "received_at" else F.col("seq"), BLOCKS[kind])


def _nth(counts: DataFrame, changes: DataFrame, runs: DataFrame, kind: str) -> DataFrame:
    """run_id and the run's n-th smallest value of ``kind``, for runs whose feed has n items."""
    before = Window.partitionBy("feed_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.where(F.col("kind") == kind).select("feed_id", "block", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    wanted = runs.withColumnRenamed("n", "aim").join(blocks, "feed_id").where("before < aim AND aim <= before + n")
    wanted = materialize(wanted.select("run_id", "feed_id", "block", (F.col("aim") - F.col("before")).alias("aim")))
    # One block per run, and runs are a small catalog.
    chosen = [row.block for row in wanted.select("block").distinct().collect()]
    inside = changes.withColumn("block", _block(kind)).where(F.col("block").isin(chosen))
    values = inside.join(F.broadcast(wanted.select("feed_id", "block").distinct()), ["feed_id", "block"], "left_semi")
    values = values.groupBy("feed_id", "block", kind).agg(F.sum("step").alias("n")).where("n > 0")
    upto = Window.partitionBy("feed_id", "block").orderBy(kind)
    values = values.withColumn("upto", F.sum("n").over(upto))
    return wanted.join(values, ["feed_id", "block"]).where("upto >= aim").groupBy("run_id").agg(F.min(kind).alias(f"last_{kind}"))


def update_stops(spark, root: str, batch_id: int, lines: DataFrame, runs: DataFrame) -> None:
    """Folds one batch of lines into the state and publishes every run."""
    changes = record_changes(spark, root, batch_id, lines, items_only=True)
    added = [changes.select("feed_id", F.lit(kind).alias("kind"), _block(kind).alias("block"), F.col("step").cast("long").alias("n")) for kind in BLOCKS]
    path = latest_batch(spark, f"{root}/counts", batch_id)
    counts = spark.read.schema(COUNTS).parquet(path) if path else spark.createDataFrame([], COUNTS)
    counts = counts.unionByName(added[0]).unionByName(added[1]).groupBy("feed_id", "kind", "block").agg(F.sum("n").alias("n"))
    write_batch(counts.where("n <> 0"), f"{root}/counts", batch_id)
    counts = spark.read.schema(COUNTS).parquet(latest_batch(spark, f"{root}/counts", batch_id + 1))

    runs = runs.select("run_id", "feed_id", "n")
    every = logged(spark, root, batch_id + 1)
    stops = materialize(_nth(counts, every, runs, "received_at").join(_nth(counts, every, runs, "seq"), "run_id"))
    first, last = stops.agg(F.min("last_received_at"), F.max("last_seq")).first()
    late = logged(spark, root, batch_id + 1, (F.col("received_at") > F.lit(first)) & (F.col("seq") <= F.lit(last)))
    ends = F.broadcast(stops.join(runs, "run_id").select("run_id", "feed_id", "last_received_at", "last_seq"))
    missed = late.join(ends, "feed_id").where("received_at > last_received_at AND seq <= last_seq").groupBy("run_id").agg(F.sum("step").alias("missed"))
    totals = counts.where("kind = 'seq'").groupBy("feed_id").agg(F.sum("n").alias("total"))
    report = runs.join(totals, "feed_id", "left").join(stops, "run_id", "left").join(missed, "run_id", "left")
    write_batch(report.select(
        "run_id", "feed_id", F.least("n", F.coalesce("total", F.lit(0))).alias("items"), F.col("last_received_at").alias("stop_at"),
        F.when(F.col("last_received_at").isNotNull(), F.coalesce("missed", F.lit(0))).alias("missed"),
    ), f"{root}/report", batch_id)


def start_stop_stream(lines_stream: DataFrame, runs: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Starts the job, or resumes the one that ``root`` belongs to; ``runs`` holds run_id, feed_id and n."""
    spark = lines_stream.sparkSession
    written: set[int] = set()
    rows, schema = runs.select("run_id", "feed_id", "n").collect(), "run_id long, feed_id long, n long"

    def update(batch: DataFrame, batch_id: int) -> None:
        update_stops(spark, root, batch_id, batch, spark.createDataFrame(rows, schema))
        drop_old_versions(spark, root, ["counts", "report"], batch_id, written)

    writer = lines_stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
