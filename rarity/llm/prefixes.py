"""The prefix trie of many conversations, from fingerprints that can be cut and joined.

A sequence of turns has the fingerprint sum(v[i] * B**i) modulo 2**64 (twice, with two
bases), v being a turn's content hash.  Fingerprints form a monoid with lengths: the one
of X followed by Y is f(X) + B**len(X) * f(Y).  So a conversation that starts with the
head of another one gets all its prefixes from the running fingerprints of both, and
no rebuilt text ever exists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarity.session import shared_dir

# Odd 64-bit bases of the two fingerprints; a later pair replaces one under which different prefixes collide.
BASES = [
    (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F),
    (0xD6E8FEB86659FD93, 0xA0761D6478BD642F),
    (0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3),
]
# Ids of a node's finished conversations are joined in blocks of 2**ID_BLOCK_BITS consecutive ids.
ID_BLOCK_BITS = 9
NODE = ["depth", "a", "b"]
NO_IDS = hashlib.sha256(b"").hexdigest()


def _power(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent modulo 2**64; negative exponents take the inverse of the odd base."""
    inverse = np.uint64(pow(base, -1, 2**64))
    square = np.where(exponents < 0, inverse, np.uint64(base))
    left, result = np.abs(exponents), np.ones(len(exponents), dtype=np.uint64)
    while left.any():
        result = np.where(left & 1, result * square, result)
        square, left = square * square, left >> 1
    return result


def _hashes(content: pa.Array) -> np.ndarray:
    """The first two 64-bit words of each content hash."""
    return np.frombuffer(b"".join(content.to_pylist()), dtype="<u8").reshape(-1, 4)[:, :2]


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A long column as unsigned numbers, which wrap around."""
    return batch.column(name).to_numpy().view(np.uint64)


def _running(bases: tuple[int, int]):
    """Adds place, fingerprints and word count of each turn's prefix within its task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, length, sums = None, 0, np.zeros(3, dtype=np.uint64)
        for batch in batches:
            conv = batch.column("conv").to_numpy()
            if not len(conv):
                continue
            first = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
            sizes = np.diff(first, append=len(conv))
            carried = conv[0] == last
            place = np.arange(len(conv)) - np.repeat(first, sizes)
            if carried:
                place[:sizes[0]] += length
            content = _hashes(batch.column("content"))
            terms = [content[:, i] * _power(base, place) for i, base in enumerate(bases)]
            total = np.cumsum(np.stack([*terms, _column(batch, "own_words")]), axis=1)
            total -= np.repeat(np.concatenate((np.zeros((3, 1), np.uint64), total[:, first[1:] - 1]), axis=1), sizes, axis=1)
            if carried:
                total[:, :sizes[0]] += sums[:, None]
            last, length, sums = conv[-1], place[-1] + 1, total[:, -1].copy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), pa.array(place), *map(pa.array, total.view(np.int64)), batch.column("own_words"),
                 batch.column("content")],
                ["conv", "place", "a", "b", "words", "own_words", "content"],
            )

    return scan


def _continued(carry: dict[int, tuple], bases: tuple[int, int]):
    """Puts what earlier tasks hold of a conversation in front of its turns in a later task."""

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, conv = batch.column("part").to_numpy(), batch.column("conv").to_numpy()
            columns = {name: batch.column(name).to_numpy().copy() for name in ("place", "a", "b", "words")}
            for task in np.unique(part):
                if task in carry:
                    before, length, a, b, words = carry[task]
                    rows = (part == task) & (conv == before)
                    for name, base, start in (("a", bases[0], a), ("b", bases[1], b)):
                        moved = columns[name][rows].view(np.uint64) * np.uint64(pow(base, length, 2**64))
                        columns[name][rows] = (moved + np.uint64(start % 2**64)).view(np.int64)
                    columns["place"][rows] += length
                    columns["words"][rows] += words
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[n]) if n in columns else batch.column(n) for n in batch.schema.names], batch.schema.names
            )

    return shift


def turn_prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str,
                  bases: tuple[int, int] = BASES[0]) -> DataFrame:
    """Every turn with the fingerprint of its conversation up to it.

    Returns ``conv``, ``place`` (from 0), ``a``, ``b`` and ``words`` (both fingerprints and the
    number of words, up to and with this turn), ``own_words`` and ``content`` (SHA-256 of role
    and text).  Turns are range-partitioned in order, so a conversation of any length spreads
    over tasks; one row per task then carries the sums on to the next.
    """
    shared_dir(turns.sparkSession)
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("own_words"),
    )
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("content")]
    local = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "content", "own_words")
        .mapInArrow(_running(bases), "conv long, place long, a long, b long, words long, own_words long, content binary")
        .withColumn("part", F.spark_partition_id()).checkpoint()
    )
    ends = local.groupBy("part").agg(
        F.min("conv").alias("first"), F.max(F.struct("conv", "place", "a", "b", "words")).alias("last")
    )
    carry: dict[int, tuple] = {}
    held = None
    for part, first, (conv, place, a, b, words) in ends.orderBy("part").collect():  # one row per task
        if held and held[0] == first:
            carry[part] = held
        if held and held[0] == conv:
            _, length, held_a, held_b, held_words = held
            a, b = (h + x * pow(base, length, 2**64) for h, x, base in zip((held_a, held_b), (a, b), bases))
            place, words = place + length, words + held_words
        held = (conv, place + 1, a % 2**64, b % 2**64, words)
    if carry:
        local = local.mapInArrow(_continued(carry, bases), local.schema)
    return local.drop("part")


def _spliced(bases: tuple[int, int]):
    """Fingerprints of rebuilt prefixes, and of what precedes their last turn."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shift, depth = batch.column("shift").to_numpy(), batch.column("depth").to_numpy()
            content = _hashes(batch.column("content"))
            out = []
            for i, (name, base) in enumerate(zip("ab", bases)):
                own = _column(batch, name) - _column(batch, f"cut_{name}")
                whole = _column(batch, f"head_{name}") + own * _power(base, shift)
                out += [whole, whole - content[:, i] * _power(base, depth - 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("depth"), *(pa.array(x.view(np.int64)) for x in out),
                 batch.column("words"), batch.column("own_words"), batch.column("content")],
                ["conv", "depth", "a", "parent_a", "b", "parent_b", "words", "own_words", "content"],
            )

    return join


def rebuilt_prefixes(turns: DataFrame, splices: DataFrame, bases: tuple[int, int] = BASES[0]) -> DataFrame:
    """One row per conversation and prefix length, from ``turn_prefixes`` and the splices (see ``prefix_trie``)."""
    splices = splices.select(F.col("conv").cast("long"), F.col("base").cast("long"), F.col("head").cast("long"))
    start = turns.select(F.col("conv").alias("base"), "place", "a", "b", "words", "own_words", "content")
    heads = splices.join(start, "base").where("place < head").withColumn("depth", F.col("place") + 1)
    taken = heads.groupBy("conv").agg(F.max(F.struct("depth", "a", "b", "words")).alias("taken"))
    cuts = turns.select("conv", (F.col("place") + 1).alias("head"), F.struct("a", "b", "words").alias("cut"))
    joints = splices.join(taken, "conv", "left").join(cuts, ["conv", "head"], "left")

    def part(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    own = turns.join(joints, "conv").where("place >= head").select(
        "conv", (part("taken.depth") + F.col("place") + 1 - F.col("head")).alias("depth"),
        (part("taken.depth") - F.col("head")).alias("shift"), "a", "b", "own_words", "content",
        (part("taken.words") + F.col("words") - part("cut.words")).alias("words"),
        part("taken.a").alias("head_a"), part("taken.b").alias("head_b"), part("cut.a").alias("cut_a"), part("cut.b").alias("cut_b"),
    )
    nothing = {n: F.lit(0).cast("long") for n in ("shift", "head_a", "head_b", "cut_a", "cut_b")}
    rows = own.unionByName(heads.withColumns(nothing).select(own.columns)).mapInArrow(
        _spliced(bases), "conv long, depth long, a long, parent_a long, b long, parent_b long, words long, own_words long, content binary"
    )
    zero = F.lit(0).cast("long")
    roots = splices.select("conv", *[zero.alias(c) for c in ("depth", "a", "b", "words", "own_words")])
    return rows.unionByName(roots, allowMissingColumns=True)


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per node: SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are first joined in blocks, everywhere; a node's blocks then pass one after the other
    through one running hash, so a node where very many conversations end needs no more memory.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv", ID_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key != node:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, running.hexdigest())])

    return (
        blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
        .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
    )


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)


def prefix_trie(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str,
                splices: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one node per distinct sequence of first turns.

    ``splices`` (``conv``, ``base``, ``head``: whole numbers, one row per ``conv``) names the conversations and how each
    is rebuilt: the first ``head`` turns of conversation ``base`` (all if it has fewer), then its
    own turns after its first ``head``.  By default every conversation stands as it is.

    Returns per node: ``conv`` (its smallest member), ``depth`` (0 for the root), ``parent`` (the
    parent's smallest member), ``members``, ``children``, ``leaves`` (childless nodes in its
    subtree, itself included), ``saved_words`` (words that its subtree holds once instead of once
    per member) and ``ends_sha256`` (SHA-256 of the ids of members that end here).

    Turns are ordered by ``turn_col``, null first, then by role and content hash; repeated rows are
    turns of their own.  Null roles and texts are empty.  Rows without a conversation are left out,
    an empty table has no nodes, other columns are ignored.

    Nodes are groups of equal fingerprints.  Each group is verified: its last turns must refer to the same
    content and its parents must agree, which by induction makes whole prefixes equal.
    """
    for bases in BASES:
        prefixes = turn_prefixes(turns, conv_col, turn_col, role_col, text_col, bases)
        if splices is None:
            convs = prefixes.select("conv").distinct()
            splices = convs.select("conv", F.col("conv").alias("base"), F.lit(0).alias("head"))
        paths = rebuilt_prefixes(prefixes, splices, bases).checkpoint()
        above = F.struct("parent_a", "parent_b")
        nodes = paths.groupBy(*NODE).agg(
            F.min(F.struct("conv", (F.col("words") - F.col("own_words")).alias("before"))).alias("owner"),
            F.min(above).alias("parent"), F.min(above).eqNullSafe(F.max(above)).alias("same_parent"),
            F.min("content").eqNullSafe(F.max("content")).alias("same_turn"),
        ).checkpoint()
        if nodes.where("NOT (same_parent AND same_turn)").isEmpty():
            return _measured(paths, nodes)
    raise RuntimeError("different conversations have equal fingerprints under every base")


def _measured(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Counts and sums over subtrees, without visiting any ancestor twice.

    A node belongs to its smallest member, its owner.  Whoever owns a node owns the rest of its own path as well,
    so a conversation's turns split into shared ones (saved) and owned ones (kept), and each
    conversation adds to the nodes of its own path only.
    """
    key = F.struct(*NODE)
    up = F.struct((F.col("depth") - 1).alias("depth"), F.col("parent.parent_a").alias("a"), F.col("parent.parent_b").alias("b"))
    inner = nodes.where("depth > 0").groupBy(up.alias("node")).agg(F.count("*").alias("children"))
    keyed = nodes.withColumn("node", key)
    owners = keyed.join(inner, "node", "left").groupBy(F.col("owner.conv").alias("conv")).agg(
        F.min(F.struct("depth", "owner.before")).alias("owned"), F.max(F.col("children").isNull().cast("long")).alias("leaf")
    )
    ends = paths.groupBy("conv").agg(F.max(F.struct(*NODE, "words")).alias("end")).join(owners, "conv", "left").checkpoint()
    shared = F.col("owned.depth").isNull() | (F.col("depth") < F.col("owned.depth"))
    saved = F.coalesce("owned.before", "end.words") - F.col("words") + F.col("own_words")
    sums = paths.join(ends, "conv").groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("members"), F.sum(F.coalesce("leaf", F.lit(0))).alias("leaves"),
        F.sum(F.when(shared, saved).otherwise(0)).alias("saved_words"), F.min(F.struct("parent_a", "parent_b")).alias("parent"),
    )
    digests = _id_digests(ends.select("conv", "end.*")).select(key.alias("node"), "ends_sha256")
    parents = keyed.select(F.col("node").alias("up"), F.col("owner.conv").alias("parent_conv"))
    return (
        sums.select(key.alias("node"), F.when(F.col("depth") > 0, up).alias("up"), "conv", "depth", "members", "leaves", "saved_words")
        .join(inner, "node", "left").join(digests, "node", "left").join(parents, "up", "left")
        .select("conv", "depth", F.col("parent_conv").alias("parent"), "members",
                F.coalesce("children", F.lit(0)).cast("long").alias("children"), "leaves", "saved_words",
                F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    )
