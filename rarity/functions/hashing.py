"""Seeded, partition-independent uniform numbers for the samplers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of an MD5 digest are a 52-bit integer.
TWO_POW_52 = 4503599627370496.0


def seeded_uniform(seed: Column, tag: str, seq: Column) -> Column:
    """u(tag, seq) in [0, 1): the first 13 hex digits of md5('<seed>:<tag>:<seq>') / 2**52.

    The value depends only on the seed, the tag and the arrival number, so
    retried tasks, other partitionings and other batch boundaries draw the same
    coins.  ``rand()`` would not: it depends on the partition.
    """
    text = F.concat(seed.cast("string"), F.lit(f":{tag}:"), seq.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


# MD5 (RFC 1321): the constant of every step, and the rotations of every round.
_STEPS = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2.0**32).astype(np.uint32)
_TURNS = [(7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)]
_WORDS = [[k * a + b for k in range(16)] for a, b in ((1, 0), (5, 1), (3, 5), (7, 0))]
_START = [0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476]
# Messages hashed at a time: enough to make numpy's calls cheap, few enough for the processor's cache.
_CHUNK = 32768


def _md5_top(leads: np.ndarray, words: Sequence[np.ndarray | None], size: int) -> np.ndarray:
    """The first 52 bits of the MD5 digests of one-block messages, each a lead (16 words) plus the words of a row."""
    a, b, c, d = (np.full((len(leads), size), v, dtype=np.uint32) for v in _START)
    f, turned = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        kind, word = i // 16, _WORDS[i // 16][i % 16] % 16
        if kind < 2:
            x, y, z = (b, c, d) if kind == 0 else (d, b, c)
            np.bitwise_xor(y, z, out=f)
            f &= x
            f ^= z
        elif kind == 2:
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        f += leads[:, word, None] + _STEPS[i] if leads[:, word].any() else _STEPS[i]
        if words[word] is not None:
            f += words[word]
        turn = _TURNS[kind][i % 4]
        np.left_shift(f, np.uint32(turn), out=turned)
        f >>= np.uint32(32 - turn)
        f |= turned
        f += b
        a, b, c, d, f = d, f, b, c, a
    first = (a + np.uint32(_START[0])).byteswap().astype(np.int64)
    return first << 20 | (b + np.uint32(_START[1])).byteswap() >> np.uint32(12)


def seeded_coins(seeds: int, tag: str, seq: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``seeded_uniform`` * 2**52 of many rows, for every seed from 1 to ``seeds``: seed, rows and values."""
    texts = seq.astype("S20")
    lengths = np.char.str_len(texts)
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for rows in np.split(same, range(_CHUNK, len(same), _CHUNK)):
            digits = texts[rows].view(np.uint8).reshape(len(rows), 20)[:, :length]
            for width in range(1, len(str(seeds)) + 1):
                middle, size = np.frombuffer(f":{tag}:".encode(), dtype=np.uint8), width + len(tag) + 2 + int(length)
                if size > 55:
                    raise ValueError("seed, tag and number must fit in 55 characters")
                block = np.zeros((len(rows), 64), dtype=np.uint8)
                block[:, width:width + len(middle)] = middle
                block[:, size - length:size] = digits
                block[:, size], block[:, 56], block[:, 57] = 0x80, size * 8 % 256, size * 8 // 256
                table = np.ascontiguousarray(block.view("<u4").T)
                words = [w if w.any() else None for w in table]
                last, together = min(10**width - 1, seeds), -(-_CHUNK // len(rows))
                for low in range(10 ** (width - 1), last + 1, together):
                    numbers = range(low, min(low + together, last + 1))
                    leads = np.array([str(seed) for seed in numbers], dtype="S64").view("<u4").reshape(-1, 16)
                    for seed, values in zip(numbers, _md5_top(leads, words, len(rows))):
                        yield seed, rows, values
