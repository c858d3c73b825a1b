"""Turns the raw documents of a catalog folder into packed training sequences.

Each stage takes (spark, documents, folder) and returns the documents it keeps; the
last one returns packed token sequences.  ``run`` writes every stage's result as
Parquet to the shared folder and reads it again for the next, so that a stopped
stage costs only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.llm import exact_dedup, jaccard, packing, privacy, queries, resampling
from rarity.session import fresh_path


def renamed(docs: DataFrame) -> dict[str, str]:
    """A name for each column that no operator's own columns clash with."""
    return {column: f"input_{i}" for i, column in enumerate(docs.columns)}


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that look unlike the ones labelled good, by importance resampling."""
    ratio = queries.quality_ratio(spark, docs, folder)
    scored = resampling.with_priority(docs.select("doc_id", "text"), "doc_id", "text", ratio, queries.SEED)
    cut = resampling.priority_cut(scored.select("log_weight", "priority").checkpoint())
    names = renamed(docs)
    kept = docs.select(*[F.col(c).alias(n) for c, n in names.items()])
    kept = resampling.with_priority(kept, names["doc_id"], names["text"], ratio, queries.SEED)
    return kept.where(F.col("priority") >= cut).select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    index = queries.new_index(spark)
    kept = exact_dedup.keep_unique(docs, index, "doc_id", "text")
    index.drop()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group that shares 80% of its five-word sequences."""
    groups = jaccard.similar_groups(docs, "doc_id", "text", words=5, percent=80)
    later = groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct().hint("merge")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data and the words that disclose it by their kind."""
    names = renamed(docs)
    found = privacy.with_spans(docs.select(*[F.col(c).alias(n) for c, n in names.items()]), names["text"])
    found = privacy.computed_once(found, "clean", privacy.redacted(F.col(names["text"]), F.col("spans")))
    columns = {c: F.col(n) for c, n in names.items()} | {"text": F.col("clean")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("clean").cast(docs.schema["n_chars"].dataType)
    return found.select(*[value.alias(name) for name, value in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack_documents(
        docs, "doc_id", "text", queries.tokenizer_file("byte_bpe_50k.json"), queries.END_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed sequences."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
