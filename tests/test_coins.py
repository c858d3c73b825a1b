"""Coins drawn for many rows at once equal those drawn one by one."""

import hashlib

import numpy as np

from rarity.functions.hashing import seeded_coins


def test_coins_of_many_rows_are_those_of_single_rows():
    seq = np.array([0, 7, -3, 10, 99999, 123456789012, 2**63 - 1, -(2**63), *range(500, 9500)])
    drawn = np.full((1001, len(seq)), -1)
    for seed, rows, values in seeded_coins(1000, "admit", seq):
        drawn[seed, rows] = values
    assert (drawn[1:] >= 0).all()
    for seed in (1, 9, 10, 99, 100, 999, 1000):
        assert drawn[seed].tolist() == [int(hashlib.md5(f"{seed}:admit:{s}".encode()).hexdigest()[:13], 16) for s in seq]
