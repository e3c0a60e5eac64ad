"""Word shingle sets and their SuperMinHash signatures (Ertl 2017), computed per batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterflow.llm.arrays import expand, lengths_to_offsets
from meterflow.llm.words import Words
from meterflow.models.hashing import mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``: the sorted 64-bit hashes of a text's distinct shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build the shingle set of each text, lowercasing only A-Z.

        A text with fewer than ``shingle_words`` words yields a single shingle, and a text with no words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        set_ids, positions = expand(counts)
        starts = words.offsets[set_ids] + positions
        hashes = words.rolling_hash().between(
            starts, np.minimum(starts + shingle_words, words.offsets[set_ids + 1])
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = (positions == 0) | (hashes != np.roll(hashes, 1))
        return cls(hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    def digests(self) -> pa.Array:
        """Return a 128-bit digest that identifies each set."""
        sets = (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        )

    def super_min_hash(self, num_slots: int) -> np.ndarray:
        """Compute one signature per set. The probability that a slot matches equals the sets' Jaccard similarity.

        Each element generates its own permutation of the slots and assigns each slot its rank plus a random
        fraction; a slot keeps the minimum value. An element can rank only one slot first, which gives estimates
        lower variance than independent MinHash values. All sets are processed rank by rank, and a set stops once
        its slots are filled, since later ranks cannot lower a minimum. Large sets stop after the first rank.
        """
        signatures = np.full((len(self.sizes), num_slots), _EMPTY_SLOT)
        elements, set_ids = self.hashes, np.repeat(
            np.arange(len(self.sizes)), self.sizes
        )
        unfinished = self.sizes > 0

        def update_signatures(
            rank: int, slots: np.ndarray, fractions: np.ndarray
        ) -> np.ndarray:
            """Update one slot per element and return a mask of the elements whose set still has empty slots."""
            np.minimum.at(
                signatures.reshape(-1),
                set_ids * num_slots + slots,
                np.uint64(rank << 32) | fractions,
            )
            unfinished[unfinished.copy()] = (signatures[unfinished] == _EMPTY_SLOT).any(
                axis=1
            )
            return unfinished[set_ids]

        swap_indices, fractions = _draw_slots_and_fractions(elements, 0, num_slots)
        is_active = update_signatures(0, swap_indices, fractions)
        # Only elements that are still active after the first rank need Fisher-Yates shuffle state.
        elements, set_ids, perm_rows = (
            elements[is_active],
            set_ids[is_active],
            np.arange(is_active.sum()),
        )
        permutations = np.tile(
            np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)),
            (len(perm_rows), 1),
        )
        permutations[perm_rows, swap_indices[is_active]] = 0
        for rank in range(1, num_slots):
            if not len(elements):
                break
            swap_indices, fractions = _draw_slots_and_fractions(
                elements, rank, num_slots
            )
            is_active = update_signatures(
                rank, permutations[perm_rows, swap_indices], fractions
            )
            permutations[perm_rows, swap_indices] = permutations[perm_rows, rank]
            elements, set_ids, perm_rows = (
                elements[is_active],
                set_ids[is_active],
                perm_rows[is_active],
            )
        return signatures


def band_buckets(signatures: np.ndarray, num_bands: int) -> pa.Array:
    """Return a list of LSH bucket hashes for each signature, one per band. Different bands get different hashes."""
    slot_hashes = mix64(
        signatures + mix64(np.arange(signatures.shape[1], dtype=np.uint64))
    )
    buckets = (
        slot_hashes.reshape(len(signatures) * num_bands, -1).sum(axis=1).view(np.int64)
    )
    return pa.ListArray.from_arrays(np.arange(len(signatures) + 1) * num_bands, buckets)


def _draw_slots_and_fractions(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's pseudorandom index in ``[rank, num_slots)`` and its 32-bit fraction for that rank."""
    bits = mix64(elements, rank)
    return rank + ((bits >> 32) * np.uint64(num_slots - rank) >> 32).astype(
        np.int64
    ), bits & np.uint64(2**32 - 1)
