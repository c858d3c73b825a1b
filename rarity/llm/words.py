"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# A random odd 64-bit value for every byte, and the base of the polynomial that orders them.
BYTE_VALUES = np.random.default_rng(20240601).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
# Texts are handled in portions of about this many bytes.
PORTION_BYTES = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def portions(batch: pa.RecordBatch, text_at: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Splits a batch into runs of rows with bounded text.

    Yields the rows, the bytes of their texts each followed by a newline, and the
    position where each text ends.  Null texts are empty.
    """
    column, start, texts, size = batch.column(text_at), 0, [], 0
    for i in range(batch.num_rows):
        value = column[i]
        texts.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(texts[-1])
        if size >= PORTION_BYTES or i == batch.num_rows - 1:
            ends = np.cumsum([len(t) + 1 for t in texts])
            yield batch.slice(start, len(texts)), np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8), ends
            start, texts, size = i + 1, [], 0


def word_hashes(text: np.ndarray, ends: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and how many words each text has.

    Equal words (after lower-casing A-Z, if asked) have equal hashes; different
    words differ except with a chance of about 2**-64 a pair.
    """
    space = SPACES[text]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & before)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    values = (BYTE_VALUES[LOWER] if lower else BYTE_VALUES)[text[starts[0]:]]
    values[space[starts[0]:]] = 0
    spans = np.diff(starts, append=len(text))
    place = np.arange(len(values)) - np.repeat(starts - starts[0], spans)
    # Spaces after a word add nothing, so places need powers only up to the longest word.
    last = np.flatnonzero(~space & np.concatenate((space[1:], [True])))
    powers = np.cumprod(np.full(int((last - starts).max()) + 1, BASE, dtype=np.uint64))
    values *= powers[np.minimum(place, len(powers) - 1)]
    return mix(np.add.reduceat(values, starts - starts[0])), counts
