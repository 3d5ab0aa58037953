"""A minimal perfect hash function: n numbers get the places 0 to n - 1."""

from __future__ import annotations

import numpy as np

SLOTS_PER_KEY = 2


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """The keys scattered over 64 bits, differently at each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """The places of different numbers, in about four bits a number.

    A level is a row of bits, twice as many as there are keys left. Keys that are
    alone on their bit set it; the others go on to the next level. A key's place is
    the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # bits, as words of 64, and the set bits before each word
        placed = 0
        while len(keys):
            bits = SLOTS_PER_KEY * len(keys) + 63 & ~63
            slots = (_mixed(keys, len(self.levels)) % np.uint64(bits)).astype(np.int64)
            alone = np.bincount(slots, minlength=bits) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((bits, words, placed + counts.cumsum() - counts))
            placed += int(counts.sum())
            keys = keys[~alone[slots]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key. A number that was no key gets any place, or -1."""
        places, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, words, before) in enumerate(self.levels):
            slots = _mixed(keys[rest], level) % np.uint64(bits)
            at, bit = (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            hit = (words[at] >> bit) & np.uint64(1) == 1
            lower = words[at] & ((np.uint64(1) << bit) - np.uint64(1))
            places[rest[hit]] = (before[at] + np.bitwise_count(lower))[hit]
            rest = rest[~hit]
        return places
