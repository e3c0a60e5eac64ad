"""Distributed union-find for edge lists too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack

from meterflow.llm.documents import ROWS_PER_SALT
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import materialize

_FOREST_SCHEMA = "node long, root long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``input_edges`` must have two non-null id columns. Roots have no row of their own. Each iteration runs
    union-find within partitions, compresses paths across partitions, and repartitions the edges by their larger
    endpoint. This colocates and merges a node's candidate roots while keeping large components spread over all tasks.
    """
    edges = input_edges.mapInArrow(_union_find_partition, _FOREST_SCHEMA)
    while True:
        forest = materialize(
            edges.repartition("node").mapInArrow(_union_find_partition, _FOREST_SCHEMA)
        )
        inner_nodes = materialize(_inner_nodes(forest))
        if inner_nodes.isEmpty():
            return forest
        joined = salted_join(
            forest,
            inner_nodes.drop("count"),
            ["root"],
            "node",
            "left",
            inner_nodes,
            ROWS_PER_SALT,
        )
        edges = joined.select("node", coalesce("above", "root").alias("root"))


def with_component_id(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Set ``component_id`` by looking up each ``doc_id`` in the result of ``connected_components``."""
    joined = df.join(
        forest.withColumnRenamed("node", "doc_id").hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _inner_nodes(forest: DataFrame) -> DataFrame:
    """Find child nodes that also appear as a ``root`` or have multiple roots.

    Each is returned with its smallest parent (``above``) and its degree (``count``).
    """
    endpoints = forest.select(
        stack(lit(2), "node", "root", "root", lit(None)).alias("root", "above")
    )
    node_stats = endpoints.groupBy("root").agg(
        F.min("above").alias("above"), count("*").alias("count")
    )
    return node_stats.filter((col("count") > 1) & col("above").isNotNull())


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, with vectorized unions and full path compression."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, inverse_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(ids))
    edges = inverse_indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    is_non_root = ids != ids[parent]
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[parent][is_non_root]})
