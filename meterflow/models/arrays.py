"""Array helpers for converting between Arrow task data and the NumPy arrays used by models."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_CACHE_LINE = 64


def empty_aligned(shape: Sequence[int], dtype: np.dtype | type) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array for fast SIMD loads and stores."""
    nbytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(nbytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:nbytes].view(dtype).reshape(shape)
    )


def feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return the feature columns as a float64 matrix (rows x features)."""
    return np.column_stack([table[name].to_numpy() for name in features]).astype(float)


def scatter_to_valid_rows(inputs: pa.Array, results: np.ndarray) -> pa.Array:
    """Scatter ``results`` to the non-null positions of ``inputs``. Null inputs and NaN results produce null."""
    output = np.full(len(inputs), np.nan)
    output[inputs.is_valid().to_numpy(zero_copy_only=False)] = results
    return pa.array(output, from_pandas=True)
