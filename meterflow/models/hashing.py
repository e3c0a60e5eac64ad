"""Hash-based pseudo-random numbers that are deterministic across tasks and retries."""

import numpy as np

# SplitMix64 constants: the increment (the odd integer nearest to 2 ** 64 / golden ratio) and the multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each ``stream`` gives a different one-to-one mapping."""
    mixed = values + np.uint64((stream + 1) * GOLDEN_RATIO_64 % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Convert 64-bit hashes to uniform floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53
