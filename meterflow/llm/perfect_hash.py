"""A minimal perfect hash function for one shard of digests (Limasset, Rizk, Chikhi and Peterlongo 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterflow.llm.arrays import RankBitVector
from meterflow.models.hashing import mix64

_BITS_PER_KEY_AND_LEVEL = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to the slots 0 to n - 1 without collisions, using about 3.3 bits per key.

    Keys are the rows of a matrix of unsigned 64-bit words. Each level is a bit array with a bit set wherever
    exactly one key hashes; colliding keys move on to the next level. A key's slot is the rank of its bit, i.e.
    the number of set bits before it.
    """

    level_sizes: list[int]
    marks: RankBitVector

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = _BITS_PER_KEY_AND_LEVEL * len(keys)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("A perfect hash needs distinct keys")
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            RankBitVector.of(np.concatenate([*levels, np.zeros(0, bool)])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key gets -1 or, more often, the slot of another key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_to_positions(keys[pending], level, size)
            is_set = self.marks[positions]
            slots[pending[is_set]] = self.marks.rank(positions[is_set])
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        state = mix64(state ^ word, level)
    return (state % np.uint64(size)).astype(np.int64)
