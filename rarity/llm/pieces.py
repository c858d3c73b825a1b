"""Sampled SentencePiece segmentation and lossless decoding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarity.llm.words import BASE, BYTE_VALUES, mix

# Texts are handled in portions of about this many bytes.
PORTION_BYTES = 500_000
SPACE = 32
FILTER_BITS = 22


class PieceTable:
    """The pieces of a SentencePiece model, by hash of their bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        texts, self.byte_of = [b""] * processor.vocab_size(), {}
        scores = np.zeros(len(texts))
        for i in range(len(texts)):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                texts[i] = bytes([int(piece[1:-1], 16)])
                self.byte_of[texts[i][0]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                texts[i] = piece.replace("▁", " ").encode()
                scores[i] = processor.get_score(i)
        if len(self.byte_of) < 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        if any(b" " in t.lstrip(b" ") for t in texts):
            raise ValueError("pieces must not go on after a space within them")
        normal = np.array([i for i, t in enumerate(texts) if t and self.byte_of.get(t[0]) != i])
        if scores[normal].min() <= -len(texts) / 2:
            # BPE models score pieces by merge rank; frequencies fall about as 1 / rank.
            scores[normal] = -np.log(2.0 - scores[normal])
        scores[list(self.byte_of.values())] = scores[normal].min() - math.log(len(texts)) / 4
        scores -= math.log(np.exp(scores[[i for i, t in enumerate(texts) if t]]).sum())
        used = np.array([i for i, t in enumerate(texts) if t])
        # A byte that is also a normal piece is read as the latter.
        shadowed = {self.byte_of[texts[i][0]] for i in normal if len(texts[i]) == 1}
        used = np.array([i for i in used if i not in shadowed])
        hashes = np.array([_hash(texts[i]) for i in used], dtype=np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], used[order].astype(np.int32)
        self.scores = scores
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.longest = max(map(len, texts))
        self.lengths = np.array([len(t) for t in texts])
        self.bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def text(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for, without the space put before it."""
        return self.bytes[_ranges(self.starts[ids], self.lengths[ids])][1:].tobytes().decode()


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(BASE) + int(BYTE_VALUES[byte])) % 2**64
    return int(mix(np.array([value], dtype=np.uint64))[0])


@lru_cache(maxsize=2)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _chunks(text: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches that no piece crosses: spaces and the word after them."""
    space = text == SPACE
    begin = space.copy()
    begin[1:] &= ~space[:-1]
    begin[firsts] = True
    starts = np.flatnonzero(begin)
    return starts, np.diff(starts, append=len(text))


def _lattice(data: np.ndarray, lengths: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges (start, end, piece) between the bytes of distinct chunks, sorted by end."""
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    at, value = np.arange(len(data)), np.zeros(len(data), dtype=np.uint64)
    found = []
    for size in range(1, table.longest + 1):
        inside = left[at] >= size
        at, value = at[inside], value[inside]
        if not len(at):
            break
        value = value * BASE + BYTE_VALUES[data[at + size - 1]]
        key = mix(value)
        likely = np.flatnonzero(table.maybe[key >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(table.keys, key[likely]), len(table.keys) - 1)
        right = table.keys[place] == key[likely]
        start = at[likely[right]]
        found.append((start, start + size, table.ids[place[right]]))
    start, end, piece = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(end, kind="stable")
    return start[order], end[order], piece[order]


def sample_pieces(texts: list[bytes], seeds: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Samples one segmentation per text; returns all piece ids and how many each text has.

    Forward filtering sums the chances of all segmentations of each distinct chunk
    up to every byte; backward sampling then draws, for every occurrence, the last
    piece in proportion to its share, and so on to the chunk's start.  The draws
    are hashes of the text's seed and the position.
    """
    texts = [b" " + t if t else t for t in texts]
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if not len(text):
        return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
    firsts = np.cumsum(sizes) - sizes
    starts, lengths = _chunks(text, firsts[sizes > 0])
    powers = np.cumprod(np.full(lengths.max(), BASE, dtype=np.uint64))
    place = np.arange(len(text)) - np.repeat(starts, lengths)
    _, sample, kind = np.unique(
        mix(np.add.reduceat(BYTE_VALUES[text] * powers[place], starts)), return_index=True, return_inverse=True
    )
    own = lengths[sample]
    data = text[_ranges(starts[sample], own)]
    start, end, piece = _lattice(data, own, table)

    # Forward: chance[b] is the log chance of all ways to reach the end of byte b from its chunk's start;
    # weight is each edge's share of it.  Logarithms keep chunks of any length in range.
    chunk_start = np.repeat(np.cumsum(own) - own, own)
    chance, weight = np.zeros(len(data)), np.empty(len(start))
    step = end - chunk_start[end - 1]
    by_step = np.argsort(step, kind="stable")
    bounds = np.concatenate(([0], np.cumsum(np.bincount(step)))).tolist()
    for low, high in zip(bounds, bounds[1:]):
        if low < high:
            edges = by_step[low:high]
            target, source = end[edges] - 1, start[edges]
            ways = table.scores[piece[edges]] + np.where(source == chunk_start[target], 0.0, chance[source - 1])
            first = np.flatnonzero(np.diff(target, prepend=-1))
            counts = np.diff(first, append=len(target))
            best = np.maximum.reduceat(ways, first)
            ways = np.exp(ways - np.repeat(best, counts))
            total = np.add.reduceat(ways, first)
            chance[target[first]] = best + np.log(total)
            weight[edges] = ways / np.repeat(total, counts)

    # Backward: one draw among the edges that end at the current byte.
    running = np.cumsum(weight)
    first_edge = np.searchsorted(end, np.arange(1, len(data) + 2))
    below = np.concatenate(([0.0], running))
    out = np.full(len(text), -1, dtype=np.int32)
    by_kind = np.argsort(kind, kind="stable")  # neighbours then look up neighbouring edges
    floor = starts[by_kind]
    seed = np.repeat(seeds, sizes)[floor]
    node = np.cumsum(own)[kind[by_kind]] - 1
    spot = floor + lengths[by_kind] - 1
    home = -np.repeat(firsts, sizes)[floor]
    while len(node):
        draw = mix(seed ^ mix((spot + home).astype(np.uint64))) >> np.uint64(11)
        share = draw.astype(np.float64) * 2.0**-53
        low, high = first_edge[node], first_edge[node + 1]
        edge = np.searchsorted(running, below[low] + share * (below[high] - below[low]), side="right")
        edge = np.clip(edge, low, high - 1)
        out[spot] = piece[edge]
        size = end[edge] - start[edge]
        more = spot - size >= floor
        node, spot = (node - size)[more], (spot - size)[more]
        seed, home, floor = seed[more], home[more], floor[more]
    chosen = out >= 0
    counts = np.diff(np.concatenate(([0], np.cumsum(chosen)))[np.concatenate((firsts, [len(text)]))])
    return out[chosen], counts


def encode_sampled(documents: DataFrame, id_col: str, text_col: str, model: bytes, seed: int = 0,
                   decoded_as: str | None = None) -> DataFrame:
    """One sampled segmentation per row: the other columns and ``pieces``, an array of piece ids.

    The sample depends on the seed, the row's id and the text alone.  Null and
    empty texts have no pieces; rows with the same id and text get the same
    pieces.  A column already named ``pieces`` is replaced; the text is dropped.
    An empty table gives no rows.  With ``decoded_as``, a column of that name holds the text that
    the pieces stand for (empty for null), decoded where they were sampled, so that
    checking a collection takes one worker and one piece table per core.
    """
    added = ["pieces", *([decoded_as] if decoded_as else [])]
    others = [c for c in documents.columns if c not in (text_col, *added)]
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = documents.select(key.alias("_seed"), F.col(text_col).alias("_text"), *others)
    schema = documents.select(*others).withColumn("pieces", F.lit(None).cast("array<int>"))
    schema = (schema.withColumn(decoded_as, F.lit(None).cast("string")) if decoded_as else schema).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            seeds = batch.column(0).to_numpy().astype(np.uint64)
            low, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(texts[-1])
                if size >= PORTION_BYTES or i == batch.num_rows:
                    ids, counts = sample_pieces(texts, seeds[low:i], table)
                    offsets = np.concatenate(([0], np.cumsum(counts)))
                    columns = [*batch.slice(low, i - low).columns[2:], pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))]
                    if decoded_as:
                        columns.append(pa.array([table.text(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, [*others, *added])
                    low, texts, size = i, [], 0

    return rows.mapInArrow(encode, schema)


def decoded(pieces: Column, model: bytes) -> Column:
    """The text that piece ids stand for; null for null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        table = _table(model)

        return rows.map(lambda ids: None if ids is None else table.text(np.asarray(ids, dtype=np.int64)))

    return decode(pieces)
