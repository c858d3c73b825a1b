"""Raw text inputs: point files of ``x,y`` lines and streams of item lines.

``read_points`` numbers the lines of headerless point files in file order (files
by path, lines as they appear) and fails the job on a malformed line, as a run
over such a file must.  ``parse_item_lines`` turns any DataFrame of text lines,
batch or streaming (a socket, Kafka or file source), into integer items, with
the reason for every line that is not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.functions.parsing import FEED_SPACE, is_integer_text, trim_chars
from rarity.operators.numbering import number_rows
from rarity.sources.point_files import parse_point_lines


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """id (0-based line number over the files in path order), x, y; a malformed line raises.

    A file may be split across tasks; (file path, split start, row id within the
    split) is the order of the lines, and block-wise numbering makes it dense
    without a global window.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_in_split"),
        F.col("value").alias("line"),
    )
    numbered = number_rows(
        raw,
        partition_cols=[],
        order_cols=["file_name", "block_start", "row_in_split"],
        block_cols={"file_blk": F.col("file_name"), "split_blk": F.col("block_start")},
        pos_col="id",
    )
    parsed = parse_point_lines(numbered)
    # A filter, unlike a column, is evaluated whatever the caller selects.
    message = F.concat(F.lit("malformed point line ("), F.col("reason"), F.lit("): "), F.col("line"))
    accepted = F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(True)
    return parsed.where(accepted).select("id", "x", "y")


def parse_item_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds item (bigint, null when malformed) and reason ('blank', 'overflow', 'syntax')."""
    body = trim_chars(F.col(value_col), FEED_SPACE)
    digits = is_integer_text(body)
    value = F.when(digits, body.try_cast("long"))
    reason = (
        F.when(body == "", F.lit("blank"))
        .when(digits & value.isNull(), F.lit("overflow"))
        .when(~digits, F.lit("syntax"))
    )
    return lines.withColumns({"item": value, "reason": reason})
