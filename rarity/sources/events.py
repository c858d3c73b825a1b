"""Events read as points in (value, time) and as items (value buckets)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarity.functions.numeric import is_finite
from rarity.operators.numbering import number_by

# Time axis origin; y is hours since then.
EPOCH = "2024-01-01 00:00:00"
MICROS_PER_HOUR = 3.6e9
# Item of an event: its value in buckets of this width.
VALUE_BUCKET = 10


def event_points(events: DataFrame) -> DataFrame:
    """event_id, x = value, y = hours since the epoch; rows without a finite point are skipped."""
    hours = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ts")) / F.lit(MICROS_PER_HOUR)
    return events.where(F.col("ts").isNotNull() & is_finite(F.col("value"))).select(
        "event_id", F.col("value").alias("x"), hours.alias("y")
    )


def event_items(events: DataFrame, total_col: str | None = None) -> DataFrame:
    """Items in (seq, item) order: seq = event_id, item = floor(value / 10), as weighted rows.

    Rows equal in (seq, item) are merged into one row of weight cnt that covers
    the consecutive positions pos .. pos+cnt-1, so repeated ids cost nothing.
    """
    items = (
        events.where(is_finite(F.col("value")))
        .select(F.col("event_id").alias("seq"), F.floor(F.col("value") / VALUE_BUCKET).cast("long").alias("item"))
        .groupBy("seq", "item")
        .agg(F.count("*").alias("cnt"))
        .withColumn("stream", F.lit(0))
    )
    return number_by(items, ["stream"], "seq", ["item"], weight="cnt", total_col=total_col).drop("stream")
