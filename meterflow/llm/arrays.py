"""Executor-side NumPy utilities: ragged arrays, hashing and bit vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from meterflow.models.hashing import GOLDEN_RATIO_64, mix64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return values[run_starts], np.diff(run_starts, append=len(values))


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` by ``lengths`` along the first axis and encode each segment as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(lengths_to_offsets(lengths) * values.strides[0], pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of ``dtype`` and the element count of each value."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64)
        // np.dtype(dtype).itemsize,
    )


class RollingHash:
    """Computes a 64-bit hash of any short window of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, bits: np.ndarray) -> RankBitVector:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        return cls(np.packbits(padded, bitorder="little").view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_bits_mask
        )
