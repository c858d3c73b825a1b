"""Token ids in Huffman-coded files that can be decoded from many places at once.

A file set is a folder with two Parquet tables, written and read by Spark, so that any store
Spark reaches will do and a lost executor's file is written again:

* ``codes``: ``token`` and ``bits``, the length of its code.  Codes are canonical: sorted by
  length, then id, they count upwards, so the lengths say everything.
* ``documents``: one row per document in ascending id order: ``file`` (files are numbered in
  that order), ``place`` (tokens before it in its file), ``id``, ``n_tokens``, ``code`` (its codes, first bit highest,
  padded to whole bytes) and ``blocks`` (little-endian 32-bit numbers: how many bits each block of
  ``BLOCK`` tokens takes, but for the last).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarity.llm.packing import load_encoder
from rarity.session import fresh_path

# Tokens between two places from which decoding can start.
BLOCK = 128
# Longest code, as long as the vocabulary fits: a decoding table has 2**LONGEST entries.
LONGEST = 16
# Texts are tokenized, and tokens are coded, in portions of about this many.
PORTION_TOKENS = 500_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``longest`` bits (package-merge).

    ``counts`` are positive.  If there are more symbols than such codes, the limit is as
    long as it has to be.  A single symbol takes one bit.
    """
    n = len(counts)
    lengths = np.zeros(n, dtype=np.int64)
    if n < 2:
        return lengths + 1
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, items = [np.ones(n, dtype=bool)], leaves
    for _ in range(max(longest, (n - 1).bit_length()) - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((leaves, pairs))
        by_weight = np.argsort(merged, kind="stable")
        items = merged[by_weight]
        levels.append(by_weight < n)
    wanted = 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:wanted].sum())
        lengths[order[:taken]] += 1
        wanted = 2 * (wanted - taken)
    return lengths


class Codebook:
    """Canonical codes of token ids, and the table that decodes them."""

    def __init__(self, tokens: np.ndarray, bits: np.ndarray):
        order = np.lexsort((tokens, bits))
        self.tokens, sizes = tokens[order].astype(np.int64), bits[order].astype(np.int64)
        self.longest = int(sizes.max(initial=1))
        # In a table of all bit strings of the longest length, a code fills the entries that it starts.
        entries = np.int64(1) << (self.longest - sizes)
        starts = np.cumsum(entries) - entries
        top = int(tokens.max(initial=0)) + 1
        self.code, self.size = np.zeros(top, dtype=np.uint64), np.zeros(top, dtype=np.int64)
        self.code[self.tokens], self.size[self.tokens] = (starts >> (self.longest - sizes)).astype(np.uint64), sizes
        table = np.repeat(self.tokens << 6 | sizes, entries)
        self.table = np.concatenate((table, np.ones((1 << self.longest) - len(table), dtype=np.int64)))

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, list[bytes]]:
        """Codes documents that end at ``ends`` in ``ids``: all bytes, each one's byte count and block sizes."""
        sizes = self.size[ids]
        bits = np.concatenate(([0], np.cumsum(sizes)))
        starts = np.concatenate(([0], ends[:-1]))
        n_bytes = (bits[ends] - bits[starts] + 7) // 8
        home = (np.cumsum(n_bytes) - n_bytes) * 8
        at = bits[:-1] + np.repeat(home - bits[starts], ends - starts)
        # Every 64-bit word begins with the codes that start in it and with the rest of the one before.
        word, offset = at >> 6, at & 63
        over = np.maximum(offset + sizes - 64, 0)
        codes = self.code[ids]
        fits = (codes >> over.astype(np.uint64)) << np.maximum(64 - offset - sizes, 0).astype(np.uint64)
        words = np.zeros(int(n_bytes.sum()) // 8 + 2, dtype=np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(fits, first) if len(first) else 0
        rest = np.flatnonzero(over)
        words[word[rest] + 1] |= codes[rest] << (64 - over[rest]).astype(np.uint64)
        blocks = []
        for start, end in zip(starts.tolist(), ends.tolist()):
            blocks.append(np.diff(bits[start:end:BLOCK]).astype("<u4").tobytes())
        return words.astype(">u8").tobytes(), n_bytes, blocks

    def decode(self, code: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decodes blocks of ``counts`` tokens from their first bits, one token of every block at a time."""
        raw = np.frombuffer(code + bytes(8), dtype=np.uint8).astype(np.int64)
        window = (raw[:-4] << 32) | (raw[1:-3] << 24) | (raw[2:-2] << 16) | (raw[3:-1] << 8) | raw[4:]
        mask, shift = (1 << self.longest) - 1, 40 - self.longest
        at = starts.copy()
        out = np.empty((BLOCK, len(starts)), dtype="<u4")
        for i in range(int(counts.max(initial=0))):
            # Blocks that are done read on within bounds; what they read is dropped below.
            entry = self.table[window[np.minimum(at >> 3, len(window) - 1)] >> (shift - (at & 7)) & mask]
            out[i] = entry >> 6
            at += entry & 63
        return out.T[np.arange(BLOCK) < counts[:, None]]


def tokenized(documents: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """``id`` and ``ids``: each whole text's tokens and ``end_id``, as little-endian unsigned 32-bit numbers."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_json)
        for batch in batches:
            start, done, size = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                done.append(np.array(encode(text.as_py() or "") + [end_id], dtype="<u4").tobytes())
                size += len(done[-1]) // 4
                if size > PORTION_TOKENS or i == batch.num_rows:
                    ids = batch.column(0).slice(start, i - start)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(done, pa.binary())], ["id", "ids"])
                    start, done, size = i, [], 0

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(tokenize, "id long, ids binary")


def _portions(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``size`` bytes in a binary column."""
    for batch in batches:
        group = np.cumsum(pc.binary_length(batch.column(column)).to_numpy().astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                yield batch.slice(low, high - low)


def token_counts(tokens: DataFrame) -> DataFrame:
    """``token`` and ``n``: how often each id occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in _portions(batches, "ids", 4 * PORTION_TOKENS):
            seen = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype="<u4"))
            if len(seen) > len(total):
                total = np.concatenate((total, np.zeros(len(seen) - len(total), dtype=np.int64)))
            total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    return tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_tokens(documents: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int, path: str) -> None:
    """Tokenizes whole texts and writes them to a new file set at ``path``, in ascending id order.

    Each document's ids are followed by ``end_id``; null and empty texts consist of it alone.  Rows
    without an id come first, repeated rows are written as often as they occur, an empty table gives
    files without documents, other columns are left out.  Codes follow from the counts over all documents; the
    tokens are kept in the shared folder between counting and coding, so no text is tokenized twice.
    """
    spark = documents.sparkSession
    staged = fresh_path(spark, "token-ids")
    tokenized(documents, id_col, text_col, tokenizer_json, end_id).write.parquet(staged)
    tokens = spark.read.parquet(staged)
    counts = token_counts(tokens).orderBy("token").collect()  # at most one row per vocabulary entry
    used, seen = (np.array([row[i] for row in counts], dtype=np.int64) for i in (0, 1))
    bits = code_lengths(seen)
    codes = spark.createDataFrame([*zip(used.tolist(), bits.tolist())], "token long, bits long")
    codes.coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(used, bits)
        for batch in _portions(batches, "ids", 4 * PORTION_TOKENS):
            documents = batch.column("ids").to_pylist()
            ends = np.cumsum([len(d) // 4 for d in documents])
            code, sizes, blocks = book.encode(np.frombuffer(b"".join(documents), dtype="<u4"), ends)
            stops = np.cumsum(sizes).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(ends, prepend=0)),
                 pa.array([code[stop - size:stop] for size, stop in zip(sizes.tolist(), stops)], pa.binary()),
                 pa.array(blocks, pa.binary())],
                ["id", "n_tokens", "code", "blocks"],
            )

    coded = tokens.mapInArrow(encode, "id long, n_tokens long, code binary, blocks binary")
    coded = coded.repartitionByRange("id").sortWithinPartitions("id", "n_tokens", "code")
    _placed(coded).withColumn("file", F.spark_partition_id()).write.parquet(f"{path}/documents")


def _placed(rows: DataFrame) -> DataFrame:
    """Adds ``place``: the tokens of all rows before each one in its partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            yield batch.append_column("place", pa.array(total + np.cumsum(sizes) - sizes))
            total += int(sizes.sum())

    return rows.mapInArrow(add, "id long, n_tokens long, code binary, blocks binary, place long")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``."""
    codes = spark.read.parquet(f"{path}/codes").collect()  # at most one row per vocabulary entry
    used, bits = (np.array([row[i] for row in codes], dtype=np.int64) for i in (0, 1))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(used, bits)
        for batch in _portions(batches, "code", PORTION_TOKENS):
            codes = batch.column("code").to_pylist()
            sizes = batch.column("n_tokens").to_numpy()
            n_blocks = (sizes + BLOCK - 1) // BLOCK
            # A document's first block starts at its first byte, every other one where the block before it ends.
            steps = np.zeros(int(n_blocks.sum()), dtype=np.int64)
            first = np.cumsum(n_blocks) - n_blocks
            inner = np.ones(len(steps), dtype=bool)
            inner[first] = False
            steps[inner] = np.frombuffer(b"".join(batch.column("blocks").to_pylist()), dtype="<u4")
            run = np.cumsum(steps)
            home = np.cumsum([0, *(len(c) * 8 for c in codes[:-1])])
            starts = run + np.repeat(home - run[first], n_blocks)
            counts = np.full(len(steps), BLOCK)
            counts[first + n_blocks - 1] = sizes - (n_blocks - 1) * BLOCK
            ids = book.decode(b"".join(codes), starts, counts).tobytes()
            stops = (np.cumsum(sizes) * 4).tolist()
            out = [ids[stop - 4 * size:stop] for size, stop in zip(sizes.tolist(), stops)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("file", "place", "id", "n_tokens")), pa.array(out, pa.binary())],
                ["file", "place", "id", "n_tokens", "ids"],
            )

    files = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    starts = files.groupBy("file").agg(F.sum("n_tokens").alias("size")).select(
        "file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first")
    )
    rows = files.mapInArrow(decode, "file int, place long, id long, n_tokens long, ids binary")
    return rows.join(F.broadcast(starts), "file").select("id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids")
