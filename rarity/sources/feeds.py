"""Item feeds: raw lines received from senders, turned into numbered items.

Copies of a line (same feed and seq) are one arrival.  An arrival is an item
when its trimmed line is an optional sign and ASCII digits that fit in 64 bits;
items are numbered by seq within their feed (``pos``), and malformed arrivals
take no position.  Order is always seq order, never arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarity.operators.numbering import number_by
from rarity.sources.text import parse_item_lines


def arrivals(lines: DataFrame) -> DataFrame:
    """One row per (feed_id, seq): the line and the receipt time of its earliest copy."""
    return lines.groupBy("feed_id", "seq").agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("copies"),
        F.min("line").alias("line"),
    )


def classify_arrivals(arr: DataFrame) -> DataFrame:
    """Adds item (bigint, null when malformed) and reason ('blank', 'overflow', 'syntax')."""
    return parse_item_lines(arr, "line")


def feed_line_errors(lines: DataFrame) -> DataFrame:
    """Every malformed arrival with its line as received and the reason."""
    return (
        classify_arrivals(arrivals(lines))
        .where(F.col("reason").isNotNull())
        .select("feed_id", "seq", "line", "reason")
    )


def feed_items(lines: DataFrame, total_col: str | None = None) -> DataFrame:
    """Items in sender order: feed_id, seq, pos, item (pos dense from 0 per feed).

    ``total_col`` adds the number of items of the feed to every row.
    """
    items = classify_arrivals(arrivals(lines)).where(F.col("reason").isNull()).select("feed_id", "seq", "item")
    numbered = number_by(items, ["feed_id"], "seq", total_col=total_col)
    return numbered.select("feed_id", "seq", "pos", "item", *([total_col] if total_col else []))
