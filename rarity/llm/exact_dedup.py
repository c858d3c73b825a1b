"""Exact deduplication of texts against a persistent index of digests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with each run of ASCII white space made one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


@dataclass(frozen=True)
class DigestIndex:
    """A table with one row per distinct text seen so far, bucketed and sorted by digest.

    ``add`` joins a new batch against it by sort-merge without moving the index,
    and appends only texts that are new.  Adding a batch twice changes nothing
    and gives the same answer, so a job that was stopped can simply run again.
    """

    spark: SparkSession
    table: str
    buckets: int

    def add(self, documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Registers a batch and returns, per row: id, ``digest``, ``keep_id``, ``group_size``, ``kept``.

        Of equal texts the smallest id stays (an id beats null), and a text that an
        earlier batch registered keeps the id it had there.  ``group_size`` counts
        the batch's rows with that text.  Null texts count as empty.  Repeated rows
        with the same id and text are all marked alike.  An empty batch gives no rows.
        """
        shared_dir(self.spark)
        rows = documents.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
        rows = rows.checkpoint()
        smallest = F.min(F.struct(F.isnull("id").alias("absent"), "id"))
        batch = rows.groupBy("digest").agg(smallest["id"].alias("keep_id"), F.count("*").alias("group_size"))
        if self.spark.catalog.tableExists(self.table):
            batch_new = batch.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti")
        else:
            batch_new = batch
        (
            batch_new.select("digest", "keep_id").repartition(self.buckets, "digest")
            .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .mode("append").saveAsTable(self.table)
        )
        known = self.spark.table(self.table).join(batch.select("digest", "group_size"), "digest")
        # Joined by the reversed digest, both sides are shuffled, and adaptive execution
        # can split the rows of one text that fills a large part of the batch.
        return (
            rows.withColumn("key", F.reverse("digest"))
            .join(known.select(F.reverse("digest").alias("key"), "keep_id", "group_size"), "key")
            .select("id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def keep_unique(documents: DataFrame, index: DigestIndex, id_col: str, text_col: str) -> DataFrame:
    """The documents whose text is new to the index, one row per text, columns unchanged.

    Of repeated rows with the same id and text, one stays.
    """
    known = index.add(documents, id_col, text_col).where("kept").select("id", "digest").distinct().checkpoint()
    marks = {"_digest": text_digest(F.col(text_col)), "_id": _id_key(F.col(id_col))}
    keepers = known.select(F.col("digest").alias("_digest"), _id_key(F.col("id")).alias("_id"))
    return (
        documents.withColumns(marks)
        .join(keepers, ["_digest", "_id"], "left_semi")
        .dropDuplicates(["_digest", "_id"])
        .drop("_digest", "_id")
    )


def _id_key(value: Column) -> Column:
    """A text that is never null and differs between a null id and an empty one."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))
