"""Bin packing of document pieces into as few training sequences as possible, without splitting them further.

A sequence can hold at most two *large* pieces, those above a third of its capacity, so placing them is a
matching problem, which a greedy algorithm solves exactly. The smaller pieces are then packed using
best-fit decreasing.

Pieces are hash-partitioned into shards of bounded size. Each shard follows the corpus's length distribution, so
packing shards independently costs about one partly filled sequence in several thousand.
"""

import bisect
import math
from collections import deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from meterflow.errors import BadDataError
from meterflow.sources.scratch import materialize

PIECES_PER_SHARD = 20_000


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and a contiguous ``offset`` in it.

    Every row is packed, including duplicates and rows with null ids. Ties on length are broken by
    ``doc_id`` and ``piece``. Other columns are preserved without passing through the packing tasks, and existing
    ``sequence_id`` and ``offset`` columns are replaced. A length that is null, negative or above ``capacity`` raises
    ``BadDataError``. Empty input returns no rows.

    Rows are sharded by position, so duplicates cannot cause skew. With more than one shard,
    the layout therefore depends on how ``pieces`` is partitioned.
    """
    row = struct(
        *(f"`{name}`" for name in pieces.drop("sequence_id", "offset").columns)
    ).alias("row")
    indexed = materialize(
        pieces.select(monotonically_increasing_id().alias("position"), row)
    )
    piece_lengths = indexed.select("position", "row.doc_id", "row.piece", "row.length")
    n_total, n_valid = piece_lengths.agg(
        count("*"), count_if(col("length").between(0, capacity))
    ).first()
    if n_valid < n_total:
        raise BadDataError(
            f"{n_total - n_valid} pieces have no length from 0 to {capacity}"
        )
    n_shards = max(math.ceil(n_total / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        local_ids, offsets = zip(
            *place(shard["length"].to_pylist(), capacity), strict=True
        )
        shard_id = shard["shard"][0].as_py()
        sequence_ids = [local_id * n_shards + shard_id for local_id in local_ids]
        return pa.table(
            {
                "position": shard["position"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    sharded = piece_lengths.withColumn(
        "shard", pmod(xxhash64("position"), lit(n_shards))
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "position long, sequence_id long, offset long"
    )
    return indexed.join(assignments.hint("shuffle_hash"), "position").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``: concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def place(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the sequence id and offset for each of ``lengths``, which must be in descending order."""
    n_large = sum(3 * length > capacity for length in lengths)
    assignments, bins = [(0, 0)] * len(lengths), []
    for sequence_id, items in enumerate(_pair_large_items(lengths[:n_large], capacity)):
        offset = 0
        for item in items:
            assignments[item], offset = (sequence_id, offset), offset + lengths[item]
        bins.append((capacity - offset, sequence_id))
    bins.sort()
    for item in range(n_large, len(lengths)):
        best_fit = bisect.bisect_left(bins, (lengths[item], 0))
        free_space, sequence_id = (
            bins.pop(best_fit) if best_fit < len(bins) else (capacity, len(bins))
        )
        assignments[item] = (sequence_id, capacity - free_space)
        bisect.insort(bins, (free_space - lengths[item], sequence_id))
    return assignments


def _pair_large_items(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Greedily pair each item, longest first, with the longest unmatched item that fits in the same sequence.

    A candidate that fits one item also fits all later ones, so the greedy choice yields a maximum matching.
    """
    pending = deque(range(len(lengths)))
    candidates = []
    groups = []
    while pending:
        item = pending.popleft()
        while pending and lengths[item] + lengths[pending[-1]] <= capacity:
            candidates.append(pending.pop())
        groups.append([item, candidates.pop()] if candidates else [item])
    # Candidates are at most half the capacity, so any two unmatched ones fit together.
    candidates.reverse()
    return groups + [
        candidates[start : start + 2] for start in range(0, len(candidates), 2)
    ]
