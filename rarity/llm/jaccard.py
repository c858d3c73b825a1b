"""Joining texts by the Jaccard similarity of their word n-grams, with signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarity.llm.blocks import cells, deal_cells
from rarity.llm.components import connected_components
from rarity.llm.words import BASE, mix, portions, word_hashes
from rarity.session import shared_dir

# A cell of the join holds at most two blocks of about so many texts and bytes.
BLOCK_TEXTS = 2048
BLOCK_BYTES = 8_000_000
# How often n-grams occur is counted in buckets of about so many.
BUCKET_GRAMS = 1_000_000
LEAF = 32
FANOUT = 4
SIGNATURE_WORDS = 32  # 64-bit words in a token bitmap
# Packed n-grams on their way to where they are counted (see ``_deal_grams``), and back.
DEALT = {"bucket": "int", "portion": "long", "grams": "binary", "owners": "binary", "ids": "binary", "sizes": "binary"}
COUNTED = DEALT | {"times": "binary"}


def shingle_sets(text: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text as hashes, text by text, and their number.

    A text with fewer words has one n-gram, its whole sequence; one without words has none.
    """
    hashes, counts = word_hashes(text, ends)
    first = np.cumsum(counts) - counts
    grams = np.maximum(counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), grams)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams) + first[owner]
    stop = np.minimum(start + words, first[owner] + counts[owner])
    value = np.zeros(len(owner), dtype=np.uint64)
    for i in range(words):
        inside = start + i < stop
        value[inside] = value[inside] * BASE + hashes[start[inside] + i]
    value = mix(value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(counts))


def meeting_keys(
    shingles: np.ndarray, sizes: np.ndarray, percent: int, times: np.ndarray | None = None, unique: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """N-grams such that two linked texts share at least one, and how many each text has.

    ``times`` says how often each n-gram occurs in all texts; ``unique``, how many more n-grams each text has
    that occur nowhere else, and so need not be given.

    Two linked texts share at least ``percent`` of the n-grams of either.  So if each keeps its n-grams in one
    order that holds for all texts, up to the first that leaves fewer than that share, they meet in one of these.
    The rarest n-grams come first: few unrelated texts share them, while common phrases are hardly ever kept.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((shingles, owner) if times is None else (shingles, times, owner))
    before = np.zeros(len(sizes), dtype=np.int64) if unique is None else unique
    totals = sizes + before
    place = np.arange(len(shingles)) + np.repeat(before - np.cumsum(sizes) + sizes, sizes)
    sent = order[place <= (totals - (totals * percent + 99) // 100)[owner]]
    return shingles[sent], np.bincount(owner[sent], minlength=len(sizes))


def _describe(words: int):
    """Per text: the size and two digests of its n-gram set, and its length in bytes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text, ends in portions(batch, 1):
                shingles, sizes = shingle_sets(text, ends, words)
                total = np.concatenate((np.zeros((2, 1), dtype=np.uint64),
                                        np.cumsum([mix(shingles), mix(~shingles)], axis=1, dtype=np.uint64)), axis=1)
                last = np.cumsum(sizes)
                digests = total[:, last] - total[:, last - sizes]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(sizes), *[pa.array(d.view(np.int64)) for d in digests],
                    pa.array(np.diff(ends, prepend=0)),
                ], ["id", "n_shingles", "digest_a", "digest_b", "bytes"])

    return describe


def _deal_grams(words: int, buckets: int):
    """The n-grams of each portion of texts, a row for each bucket that they fall into.

    ``grams`` holds the lower halves of their hashes and ``owners`` the texts' places in the portion.  One more
    row per portion has the texts' ``ids`` and the ``sizes`` of their sets.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for rows, text, ends in portions(batch, 1):
                shingles, sizes = shingle_sets(text, ends, words)
                portion = (rows.column(2)[0].as_py() << 32) + number
                number += 1
                bucket = ((shingles >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, start = np.unique(bucket[order], return_index=True)
                owner = np.repeat(np.arange(len(sizes), dtype=_place_type(len(sizes))), sizes)[order]
                grams = shingles[order].astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([*found, portion % buckets], pa.int32()), pa.array([portion] * (len(found) + 1)),
                    _packed([*np.split(grams, start[1:])[: len(found)], None]),
                    _packed([*np.split(owner, start[1:])[: len(found)], None]),
                    _packed([None] * len(found) + [rows.column(0).to_numpy()]), _packed([None] * len(found) + [sizes]),
                ], list(DEALT))

    return deal


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _place_type(texts: int) -> str:
    return "u2" if texts <= 2**16 else "u4"


def _packed(arrays: list[np.ndarray | None]) -> pa.Array:
    return pa.array([None if a is None else a.tobytes() for a in arrays], pa.binary())


def _unpacked(column: pa.Array, kind: str) -> list[np.ndarray]:
    """The arrays of the rows that have one."""
    return [np.frombuffer(value.as_buffer(), dtype=kind) for value in column.drop_null()]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves only n-grams that occur more than once, and adds how often they do (``times``)."""
    for cell in cells(batches, ["bucket"]):
        at = pa.array(np.flatnonzero(cell.column("grams").is_valid()))
        grams = _unpacked(cell.column("grams"), "u4")
        if grams:
            _, same, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
            times = np.split(times[same].astype(np.uint32), np.cumsum([len(g) for g in grams])[:-1])
            owners = [np.frombuffer(o.as_buffer(), dtype=f"u{len(o.as_buffer()) // len(g)}") for o, g in zip(cell.column("owners").drop_null(), grams)]
            again = [t > 1 for t in times]
            columns = [_packed([v[a] for v, a in zip(values, again)]) for values in (grams, owners, times)]
            kept = cell.take(at)
            none = pa.nulls(len(grams), pa.binary())
            yield pa.RecordBatch.from_arrays([kept.column("bucket"), kept.column("portion"), *columns[:2], none, none, columns[2]], list(COUNTED))
        texts = cell.filter(cell.column("ids").is_valid())
        yield pa.RecordBatch.from_arrays([*texts.columns, pa.nulls(len(texts), pa.binary())], list(COUNTED))


def _meet(percent: int):
    """Each meeting key of a portion of texts once, with the smallest id that has it.

    The portion's other texts with the key are linked to that id at once (``first``,
    under a key of their own), so a key that very many texts share is sent once a portion.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, ["portion"]):
            ids, sizes = _unpacked(cell.column("ids"), "i8")[0], _unpacked(cell.column("sizes"), "i8")[0]
            dealt = cell.filter(cell.column("grams").is_valid())
            if not len(dealt):
                continue
            grams = _unpacked(dealt.column("grams"), "u4")
            bucket = np.repeat(dealt.column("bucket").to_numpy().astype(np.uint64), [len(g) for g in grams])
            owner = np.concatenate(_unpacked(dealt.column("owners"), _place_type(len(ids))))
            order = np.argsort(owner, kind="stable")
            known = np.bincount(owner, minlength=len(ids))
            shingles = (bucket << np.uint64(32) | np.concatenate(grams))[order]
            times = np.concatenate(_unpacked(dealt.column("times"), "u4"))[order]
            keys, counts = meeting_keys(shingles, known, percent, times, sizes - known)
            owner = np.repeat(ids, counts)
            order = np.lexsort((owner, keys))
            keys, owner = keys[order].view(np.int64), owner[order]
            new = np.ones(len(keys), dtype=bool)
            new[1:] = keys[1:] != keys[:-1]
            smallest = owner[new][np.cumsum(new) - 1]
            other = owner != smallest
            links = np.unique(np.stack((owner[other], smallest[other])), axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((keys[new], mix(links[0].view(np.uint64)).view(np.int64)))),
                pa.array(np.concatenate((owner[new], links[0]))),
                pa.concat_arrays([pa.nulls(int(new.sum()), pa.int64()), pa.array(links[1])]),
            ], ["key", "id", "first"])

    return meet


def meetings(texts: DataFrame, words: int, percent: int, grams: int) -> DataFrame:
    """``key`` and ``id`` of texts that may be linked because they share the key, or ``id`` and ``first`` directly.

    ``texts`` has id and text, and ``grams`` n-grams in all.  These are moved to where their occurrences are
    counted, in packed rows, and those that occur more than once back to their texts.
    """
    dealt = texts.select("id", "text", F.spark_partition_id().cast("long").alias("task")).mapInArrow(
        _deal_grams(words, max(1, -(-grams // BUCKET_GRAMS))), _schema(DEALT)
    )
    counted = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_count_grams, _schema(COUNTED))
    back = counted.repartition("portion").sortWithinPartitions("portion")
    return back.mapInArrow(_meet(percent), "key long, id long, first long")


class SignatureTree:
    """Texts in leaves of ``LEAF``; every node knows which token bits all and any of its texts have, and their sizes."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        bit = (shingles % np.uint64(SIGNATURE_WORDS * 64)).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        flags = np.zeros((len(sizes), SIGNATURE_WORDS * 64), dtype=bool)
        flags[owner, bit] = True
        bits = np.packbits(flags, axis=1).view(np.uint64)
        self.texts = (bits, bits, sizes, sizes)
        self.levels = [self._merge(*self.texts, LEAF)]
        while len(self.levels[-1][0]) > FANOUT:
            self.levels.append(self._merge(*self.levels[-1], FANOUT))

    @staticmethod
    def _merge(some, every, low, high, width):
        at = np.arange(0, len(low), width)
        return (np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at),
                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))

    def leaf_pairs(self, percent: int) -> np.ndarray:
        """Pairs of leaves that may hold linked texts, by descending both sides of the tree at once."""
        top = len(self.levels[-1][0])
        a, b = np.triu_indices(top)
        for depth in range(len(self.levels) - 1, -1, -1):
            keep = self._possible(self.levels[depth], a, b, percent)
            a, b = a[keep], b[keep]
            if depth:
                child = np.arange(FANOUT)
                a = (a[:, None, None] * FANOUT + child[None, :, None]).repeat(FANOUT, axis=2).reshape(-1)
                b = (b[:, None, None] * FANOUT + child[None, None, :]).repeat(FANOUT, axis=1).reshape(-1)
                inside = (a <= b) & (b < len(self.levels[depth - 1][0]))
                a, b = a[inside], b[inside]
        return np.stack((a, b), axis=1)

    def text_pairs(self, a: int, b: int, percent: int) -> np.ndarray:
        """Pairs of texts of two leaves that may be linked."""
        size = len(self.texts[2])
        first, second = np.arange(a * LEAF, min((a + 1) * LEAF, size)), np.arange(b * LEAF, min((b + 1) * LEAF, size))
        i, j = np.repeat(first, len(second)), np.tile(second, len(first))
        i, j = i[i < j], j[i < j]
        return np.stack((i, j))[:, self._possible(self.texts, i, j, percent)]

    @staticmethod
    def _possible(nodes: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether the largest possible overlap of two nodes' texts reaches the similarity."""
        some, every, low, high = nodes
        # Tokens that every text on one side has and no text on the other.
        only_a = np.bitwise_count(every[a] & ~some[b]).sum(axis=1, dtype=np.int64)
        only_b = np.bitwise_count(every[b] & ~some[a]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(high[a] - only_a, high[b] - only_b)
        union = overlap + np.maximum(only_a, low[a] - overlap) + np.maximum(only_b, low[b] - overlap)
        return (overlap > 0) & (100 * overlap >= percent * union)


def _overlaps(shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Intersection sizes between all of the given texts."""
    parts = [shingles[first[r]:first[r] + sizes[r]] for r in rows]
    _, token = np.unique(np.concatenate(parts), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), sizes[rows])
    found = np.zeros((len(rows), len(rows)), dtype=np.float64)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for start in range(0, int(token[-1]) + 1, 8192):
        low, high = np.searchsorted(token, (start, start + 8192))
        has = np.zeros((len(rows), 8192), dtype=np.float32)
        has[owner[low:high], token[low:high] - start] = 1
        found += has @ has.T
    return found


def link_sets(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component under exact Jaccard links of at least ``percent``.

    Of two leaves that the tree cannot rule out, the sets that may have a link between them are compared exactly,
    unless they are connected already.
    """
    first = np.cumsum(sizes) - sizes
    order = np.lexsort((first, sizes))
    arranged = np.concatenate([shingles[first[i]:first[i] + sizes[i]] for i in order])
    size = sizes[order]
    start = np.cumsum(size) - size
    label = np.arange(len(size))
    tree = SignatureTree(arranged, size)
    pairs = tree.leaf_pairs(percent)
    for a, b in pairs[np.argsort(pairs[:, 1] - pairs[:, 0], kind="stable")]:
        rows = np.arange(a * LEAF, min((a + 1) * LEAF, len(size)))
        if a != b:
            rows = np.concatenate((rows, np.arange(b * LEAF, min((b + 1) * LEAF, len(size)))))
        if (label[rows] == label[rows[0]]).all():
            continue
        i, j = tree.text_pairs(a, b, percent)
        open_pairs = label[i] != label[j]
        rows = np.unique((i[open_pairs], j[open_pairs]))
        if not len(rows):
            continue
        overlap = _overlaps(arranged, size, rows, start)
        union = size[rows][:, None] + size[rows][None, :] - overlap
        for i, j in zip(*np.nonzero(np.triu(100 * overlap >= percent * union, 1))):
            old, new = label[rows[i]], label[rows[j]]
            if old != new:
                label[label == max(old, new)] = min(old, new)
    out = np.empty(len(size), dtype=np.int64)
    out[order] = order[label]
    return out


def _join_cells(words: int, percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            sets, sizes = [], []
            for _, text, ends in portions(cell, cell.schema.get_field_index("text")):
                shingles, size = shingle_sets(text, ends, words)
                sets.append(shingles)
                sizes.append(size)
            node = cell.column("id").to_numpy()
            first = node[link_sets(np.concatenate(sets), np.concatenate(sizes), percent)]
            linked = first != node
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(first[linked])], ["id", "first"])

    return join


def similar_groups(documents: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by similar sets of word n-grams.

    Two texts are linked if the Jaccard similarity of their sets is at least
    ``percent`` / 100, exactly.  Returns per row: ``id``, ``n_shingles`` (size of the
    set) and ``component`` (smallest id reachable by links, its own included).

    Texts with equal sets are handled as one.  The rest is dealt into neighbourhoods
    by rare n-grams, of which linked texts must share one (``meeting_keys``); each neighbourhood is
    joined by signature trees, in blocks of bounded size.  Only texts of
    neighbourhoods with two or more members are compared.  Null, empty and blank texts
    have no n-grams and link with nothing; rows with the same id count as one
    document; rows without an id link with nothing.
    """
    shared_dir(documents.sparkSession)
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = source.mapInArrow(
        _describe(words), "id long, n_shingles long, digest_a long, digest_b long, bytes long"
    ).checkpoint()
    full = rows.where("n_shingles > 0 AND id IS NOT NULL")
    # Tables with a row per text are merged, never broadcast: that would gather them in the driver.
    # The wrapped key makes both sides shuffle, so that adaptive execution can split a set that many texts have.
    key = F.struct("digest_a", "digest_b", "n_shingles").alias("set")
    equal = full.groupBy("digest_a", "digest_b", "n_shingles").agg(F.min("id").alias("same_as")).select(key, "same_as")
    known = full.select("id", "bytes", key).join(equal.hint("merge"), "set").select("id", "bytes", "same_as").checkpoint()
    copies = known.where("id <> same_as").select("id", F.col("same_as").alias("first"))
    earlier = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grams = full.agg(F.sum("n_shingles")).first()[0] or 0
    met = meetings(source.where("id IS NOT NULL AND text IS NOT NULL"), words, percent, grams)
    near = met.select("id", F.coalesce("first", F.min("id").over(earlier)).alias("first")).where("id <> first")
    places = connected_components(near.unionByName(copies), "id", "first")
    # One text of each equal set is compared for all.
    compared = known.groupBy(F.col("id").alias("node")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("n"), F.max(F.col("id") == F.col("same_as")).alias("own")
    ).where("own")
    members = places.join(compared.hint("merge"), "node").select(F.col("node").alias("id"), F.col("component").alias("place"), "n", "bytes")
    members = members.checkpoint()
    load = members.groupBy("place").agg(F.count("*").alias("ids"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1))
    members = members.select("id", "place").join(load.where("ids > 1").select("place", blocks.alias("blocks")).hint("merge"), "place")
    texts = source.where("text IS NOT NULL").join(members.hint("merge"), "id")
    dealt = deal_cells(texts, F.col("place"), "id", F.col("blocks"))
    found = dealt.mapInArrow(_join_cells(words, percent), "id long, first long")
    groups = connected_components(found.unionByName(copies), "id", "first").withColumnRenamed("node", "id")
    return rows.select("id", "n_shingles").join(groups.hint("merge"), "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
