"""Minimal perfect hashing of 64-bit keys, built and probed in numpy.

Each level sends the remaining keys to random bits of an array about twice their number.
Keys alone on their bit stay there; the others go on to the next level. A key's slot is the
rank of its bit over all levels, so n keys fill the slots 0 to n - 1 at about 4 bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from callcast.llm.textbytes import mix


@dataclass
class PerfectHash:
    """Slots for a fixed set of keys. Other keys may get a slot too: compare a stored fingerprint."""

    sizes: list[int]
    bits: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct unsigned 64-bit integers; none at all is fine."""
        sizes, bits, ranks, placed = [], [], [], 0
        while len(keys):
            size = -(-max(64, 2 * len(keys)) // 64) * 64
            at = _bit(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            ranks.append(placed + np.cumsum(counts) - counts)
            sizes.append(size)
            bits.append(words)
            placed += int(counts.sum())
            keys = keys[~alone[at]]
        return cls(sizes, bits, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 for keys that reach no level's bit."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(zip(self.sizes, self.bits, self.ranks, strict=True)):
            at = _bit(keys[left], level, size)
            word, shift = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            out[left[hit]] = ranks[at[hit] >> 6] + below[hit]
            left = left[~hit]
        return out


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)
