"""Each operator applied to the tables of a catalog folder, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarity.llm import (
    backoff, exact_dedup, jaccard, languages, packing, pieces, prefixes, privacy, resampling, sharding, token_files, vectors,
    whitening,
)
from rarity.session import fresh_path, shared_dir

SHARDS = 24
SEQUENCE_TOKENS = 2048
END_ID = 1
FILE_END_ID = 0
COMPONENTS = 8
SEED = 20240601


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """The content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index of its own for one run."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return exact_dedup.DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}", buckets)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts.

    The index of a single report is not needed afterwards, so it is dropped.
    """
    index = new_index(spark)
    rows = index.add(read(spark, folder, "documents"), "doc_id", "text").checkpoint()
    index.drop()
    return rows.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled shard and slot for every document; shards differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048, one row per piece."""
    pieces = packing.pack_documents(
        read(spark, folder, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS
    )
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def quality_ratio(spark: SparkSession, documents: DataFrame, folder: str) -> resampling.NgramRatio:
    """The quality model: documents labelled good and not toxic against all documents."""
    good = read(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return resampling.fit_ratio(documents, good, "doc_id", "text")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether the quality sample takes it."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    ratio = quality_ratio(spark, documents, folder)
    shared_dir(spark)
    scored = resampling.with_priority(documents, "doc_id", "text", ratio, SEED).drop("text").checkpoint()
    cut = resampling.priority_cut(scored)
    return scored.withColumn("kept", F.col("priority") >= cut)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled subword segmentation of every document, decoded again to prove that it is lossless."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read(spark, folder, "documents").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    encoded = pieces.encode_sampled(documents, "doc_id", "text", model, SEED, decoded_as="decoded")
    return encoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
        (F.crc32("decoded") == F.col("text_crc32")).alias("lossless"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label, and which vector of each group stays."""
    found = vectors.near_duplicates(read(spark, folder, "embeddings"), "vec_id", "embedding", "label", threshold=0.93)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = languages.learn_languages(documents.where(~held_out), "text", "lang")
    found = languages.identify(documents, "doc_id", "text", model)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    found = jaccard.similar_groups(read(spark, folder, "documents"), "doc_id", "text", words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms that disclose it."""
    found = privacy.with_spans(read(spark, folder, "documents").select("doc_id", "text"), "text")
    counts = [privacy.of_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(privacy.listed(F.col("base")), 256).alias("base_sha256"),
        privacy.listed(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a word model trained on six sevenths of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model = backoff.train(documents.where(~held_out), "doc_id", "text")
    scores = backoff.score(documents, "doc_id", "text", model).withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """What a shared prefix cache would save when conversations reuse the heads of others.

    Each conversation starts with up to three turns of the one that leads its group of twenty ids.
    """
    turns = read(spark, folder, "conversations")
    splices = turns.select(F.col("conv_id").alias("conv")).where("conv IS NOT NULL").distinct().select(
        "conv", (F.col("conv") - F.col("conv") % 20).alias("base"), (F.crc32(F.col("conv").cast("string")) % 4).alias("head")
    )
    nodes = prefixes.prefix_trie(turns, "conv_id", "turn", "role", "text", splices)
    return nodes.select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved_words").alias("saved_tokens"),
        "ends_sha256",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids to compressed files, and says what reading them back gives."""
    path = fresh_path(spark, "token-files")
    token_files.write_tokens(
        read(spark, folder, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), FILE_END_ID, path
    )
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in steps of 1/1024, along their eight principal components with unit variance.

    Vectors that are null or hold null or non-finite entries are left out, and so are those that differ in
    length from most others.  ``deviation`` is null where a long cannot hold it.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(entries, lambda c: F.floor(c * 1024).cast("long") + 100_000)
    path = fresh_path(spark, "vectors")
    read(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("x")).write.parquet(path)
    vectors = spark.read.parquet(path)
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    vectors = vectors.where(F.size("x") == size)
    found = whitening.fit_components(vectors, size, COMPONENTS)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in found.sums]).cast("array<bigint>")
    away = F.zip_with("x", sums, lambda x, s: (x * found.rows - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / found.total)) for v in found.variances]).cast("array<double>")
    rows = whitening.whitened(vectors, found).select(
        "vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    )
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
