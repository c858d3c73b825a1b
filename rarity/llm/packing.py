"""Packing token sequences into fixed-length training sequences."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Finished pieces leave a task in portions of about this many tokens, to bound its memory.
PORTION_TOKENS = 1_000_000
# Pieces shorter than this fraction of a sequence are not cut further.
FINEST_CLASS = 32

PIECES = pa.schema([
    ("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = ("id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def load_encoder(tokenizer_json: str):
    """A byte-level BPE encoder with the vocabulary of a ``tokenizers`` JSON file.

    tiktoken gives the same ids as the ``tokenizers`` library for such files,
    about six times faster.  Special tokens written out in a text are
    recognised, as that library does by default.  ``tokenizer_json`` is the
    file's content, so executors need not see the file.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    # Byte-level BPE writes bytes as printable characters: printable Latin-1 stands for itself,
    # the other bytes follow from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode(text, allowed_special="all")


def cut_lengths(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cuts a document of ``length`` tokens into (piece length, class) pairs.

    Class k holds pieces of which exactly k fill a sequence.  Whole sequences
    come first.  The rest is cut at the largest capacity / k that fits, so pieces
    of class k are capacity // k long; each cut leaves a much shorter rest, and the
    last one, below capacity / FINEST_CLASS, stays whole.
    """
    cuts = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // (rest + 1) + 1  # the smallest k with capacity // k <= rest
        size = capacity // k
        if k > FINEST_CLASS:
            cuts.append((rest, capacity // rest))
            break
        cuts.append((size, k))
        rest -= size
    return cuts


class _Bins:
    """The open sequences of one task, one for each class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.open: dict[int, list[dict]] = {}

    def add(self, piece: dict, k: int) -> list[dict]:
        """Puts a piece into its class; returns the pieces of the sequence that it completes."""
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        if len(waiting) < k:
            return []
        return self._close(self.open.pop(k))

    def flush(self) -> list[dict]:
        """Packs what is left of all classes together, longest pieces first."""
        left = sorted((p for waiting in self.open.values() for p in waiting), key=lambda p: -p["length"])
        self.open = {}
        bins: list[tuple[int, list[dict]]] = []
        for piece in left:
            at = next((i for i, (room, _) in enumerate(bins) if room >= piece["length"]), None)
            if at is None:
                bins.append((self.capacity, []))
                at = len(bins) - 1
            room, pieces = bins[at]
            pieces.append(piece)
            bins[at] = (room - piece["length"], pieces)
        return [p for _, pieces in bins for p in self._close(pieces)]

    def _close(self, pieces: list[dict]) -> list[dict]:
        offset = 0
        for piece in pieces:
            piece["sequence_id"], piece["offset"] = self.next_sequence, offset
            offset += piece["length"]
        self.next_sequence += 1
        return pieces


def pack_documents(documents: DataFrame, id_col: str, text_col: str, tokenizer_json: str,
                   end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenizes documents and packs them into sequences of at most ``capacity`` tokens.

    Each document's ids, then ``end_id``, are cut into pieces (see ``cut_lengths``)
    and every id lands in exactly one piece.  Harmonic packing: a sequence of class k
    takes k pieces, whatever their order, so tasks fill their sequences
    independently, hold less than one sequence per class, and need no shuffle.
    ``sequence_id`` is unique over all tasks; ``ids`` are little-endian unsigned 32-bit numbers.  Null and empty texts give one piece
    with the end id; an empty table gives no rows; repeated rows are packed as often
    as they occur.  Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_json)
        bins = _Bins(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            done: list[dict] = []
            size = 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py() or "") + [end_id], dtype="<u4")
                at = 0
                for length, k in cut_lengths(len(ids), capacity):
                    piece = {"id": key, "start": at, "length": length, "ids": ids[at:at + length].tobytes(),
                             "doc_tokens": len(ids)}
                    done += bins.add(piece, k)
                    at += length
                size += len(ids)
                if size > PORTION_TOKENS:
                    yield pa.RecordBatch.from_pylist(done, schema=PIECES)
                    done, size = [], 0
            yield pa.RecordBatch.from_pylist(done, schema=PIECES)
        yield pa.RecordBatch.from_pylist(bins.flush(), schema=PIECES)

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PIECES_DDL)

