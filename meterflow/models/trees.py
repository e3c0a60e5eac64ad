"""Vectorized evaluation of the decision trees in a model table."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Level-by-level traversal: the maximum row count it is used for, and the number of trees per batch.
_FEW_ROWS, _TREES_AT_ONCE = 1024, 32


def node_field(trees: pa.Table, name: str) -> pa.Array:
    """Return one field of the ``nodes`` column, flattened in tree order."""
    return trees["nodes"].combine_chunks().flatten().field(name)


def node_values(trees: pa.Table, name: str) -> np.ndarray:
    """Return a numeric ``node_field`` as a NumPy array, filling nulls with 0."""
    return node_field(trees, name).fill_null(0).to_numpy()


class Trees:
    """Flattened tree ensemble, indexed as in ``node_field``. Values below a node's threshold go to the left child."""

    def __init__(self, trees: pa.Table, feature_indices: np.ndarray, limit: np.ndarray):
        root = np.arange(len(limit)) - node_values(trees, "node_no")
        left = root + node_values(trees, "left_node")
        right = root + node_values(trees, "right_node")
        self._inner = np.flatnonzero(left > root)
        self._roots = np.unique(root).tolist()
        self._nodes = len(limit)
        self._feature = feature_indices
        self._limit = limit
        # Left and right child indices are interleaved. Leaves point to themselves.
        self._children = np.where(
            left > root, [left, right], np.arange(len(limit))
        ).T.ravel()

    @cached_property
    def _splits(self) -> dict[int, tuple[int, float, int, int]]:
        fields = self._feature, self._limit, self._children[::2], self._children[1::2]
        return dict(
            zip(
                self._inner.tolist(),
                zip(*(field[self._inner].tolist() for field in fields)),
            )
        )

    def depths(self) -> np.ndarray:
        """Return the depth of each node, with roots at depth 0."""
        depths = np.zeros(self._nodes, int)
        for node, (_, _, left, right) in self._splits.items():
            depths[left] = depths[right] = depths[node] + 1
        return depths

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf index of every row of ``values`` (rows x features)."""
        if len(values) <= _FEW_ROWS:
            return self._follow_paths(values)
        columns = np.ascontiguousarray(values.T)

        # The trees are shallow, so evaluating every split on whole columns is faster than per-row traversal.
        # Node indices are relative to the root, so most trees need only one byte per row.
        def find_leaves(node: int, root: int, dtype: type) -> np.ndarray | np.integer:
            if node not in self._splits:
                return dtype(node - root)
            feature, threshold, left, right = self._splits[node]
            left_leaves = find_leaves(left, root, dtype)
            right_leaves = find_leaves(right, root, dtype)
            return left_leaves + (columns[feature] >= threshold).view(np.int8) * (
                right_leaves - left_leaves
            )

        def evaluate_tree(root: int, end: int) -> np.ndarray:
            leaf_offsets = find_leaves(root, root, np.min_scalar_type(root - end).type)
            return np.broadcast_to(
                np.add(leaf_offsets, root, dtype=np.int32), len(values)
            )

        return map(evaluate_tree, self._roots, [*self._roots[1:], self._nodes])

    def _follow_paths(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Compute ``leaves`` level by level, avoiding the per-split call overhead that dominates small batches."""
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        for start in range(0, len(self._roots), _TREES_AT_ONCE):
            previous = None
            nodes = np.repeat(
                np.c_[self._roots[start : start + _TREES_AT_ONCE]], len(values), axis=1
            )
            while not np.array_equal(previous, nodes):
                goes_right = flat_values.take(
                    row_offsets + self._feature.take(nodes)
                ) >= self._limit.take(nodes)
                previous = nodes
                nodes = self._children.take(nodes + nodes + goes_right)
            yield from nodes
