import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from meterflow.models.energy import TREES_SCHEMA
from meterflow.models.trees import Trees, node_values


def make_identity_trees(*leaf_counts):
    """Build one tree per leaf count, where a tree with n leaves maps each integer in [0, n) to itself."""

    def add_subtree(nodes, low, high):
        node = {"node_no": len(nodes)}
        midpoint = (low + high) // 2
        nodes.append(node)
        if midpoint == low:
            node.update(leaf_kwh=low)
        else:
            node.update(
                split_at=midpoint,
                left_node=add_subtree(nodes, low, midpoint),
                right_node=add_subtree(nodes, midpoint, high),
            )
        return node["node_no"]

    nodes_per_tree = [[] for _ in leaf_counts]
    for nodes, leaf_count in zip(nodes_per_tree, leaf_counts):
        add_subtree(nodes, 0, leaf_count)
    trees_table = pa.table(
        {"tree_id": range(len(nodes_per_tree)), "nodes": nodes_per_tree}, TREES_SCHEMA
    )
    thresholds = node_values(trees_table, "split_at")
    return Trees(trees_table, np.zeros(len(thresholds), int), thresholds), node_values(
        trees_table, "leaf_kwh"
    )


def test_traversal_reaches_correct_leaf_for_any_tree_size():
    leaf_counts = (1, 32, 64, 65, 2, 300)
    features = np.arange(3000.0) % 300
    trees, leaf_kwh = make_identity_trees(*leaf_counts)
    for leaf_count, leaf_indices in zip(
        leaf_counts, trees.leaves(features[:, None]), strict=True
    ):
        assert np.array_equal(
            leaf_kwh[leaf_indices], np.minimum(features, leaf_count - 1)
        )


def test_shallow_tree_traversal_has_low_peak_memory_per_row():
    (trees, _), features = make_identity_trees(32), (np.arange(100_000.0) % 32)[:, None]
    tracemalloc.start()
    try:
        next(trees.leaves(features))
        assert tracemalloc.get_traced_memory()[1] < 12 * len(features)
    finally:
        tracemalloc.stop()
