"""Lookups against tables that grow with the data: broadcast small tables and fall back to a join for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.llm.words import bounded_slices
from meterflow.operators.skew import salted_join
from meterflow.sources.scratch import materialize

# Maximum uncompressed size of the broadcast tables in one process.
MAX_BROADCAST_BYTES = 160 << 20
# Per-row overhead of Spark's hash tables, excluding the values.
_JOIN_BYTES_PER_ROW = 100

Slicer = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class KeyedTable:
    """Numeric columns sorted by ascending ``key``, with a trailing sentinel row of zeros for missing keys."""

    columns: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, batches: Iterable[pa.RecordBatch], n_rows: int, schema: pa.Schema
    ) -> KeyedTable:
        columns = {
            field.name: np.zeros(n_rows + 1, field.type.to_pandas_dtype())
            for field in schema
        }
        offset = 0
        for batch in batches:
            for name, values in columns.items():
                values[offset : offset + len(batch)] = batch[name]
            offset += len(batch)
        return cls(columns)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        # Search in ascending key order for CPU cache locality.
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.intp)
        indices[order] = self["key"][:-1].searchsorted(keys[order])
        return np.where(
            (self["key"][indices] == keys) & (indices < len(self["key"]) - 1),
            indices,
            -1,
        )


def lookup_join(rows: DataFrame, table: DataFrame, key: str, row_id: str) -> DataFrame:
    """Inner-join ``rows``, whose keys may be skewed, to a materialized numeric table with one row per key."""
    if table.count() * (_row_bytes(table) + _JOIN_BYTES_PER_ROW) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), key)
    return salted_join(rows, table, [key], row_id)


def map_with_tables(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    get_lookup_keys: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    compute: Callable[..., pa.RecordBatch],
    schema: StructType | str,
    slicer: Slicer = bounded_slices,
) -> DataFrame:
    """Split ``rows`` into batches with ``slicer`` and apply ``compute(batch, *keyed_tables)`` to each.

    ``tables`` must be materialized, numeric and free of nulls, each with a unique long ``key``. If their total size
    fits ``MAX_BROADCAST_BYTES``, they are broadcast and ``rows`` is not shuffled. Otherwise each batch is joined to
    only the rows that ``get_lookup_keys(batch)`` requests from each table. Both strategies give the same result.
    """
    row_counts = [table.count() for table in tables]
    if (
        sum(
            n_rows * _row_bytes(table)
            for n_rows, table in zip(row_counts, tables, strict=True)
        )
        > MAX_BROADCAST_BYTES
    ):
        return _map_with_joined_rows(
            rows, tables, get_lookup_keys, compute, schema, slicer
        )

    # Executors sort and compress the tables; the driver never decompresses them.
    sorted_blocks = (
        table.orderBy("key").mapInArrow(_serialize_batches, "data binary")
        for table in tables
    )
    serialized_tables = [
        [block.data for block in blocks.collect()] for blocks in sorted_blocks
    ]
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(
        {"packed": serialized_tables}
    )
    schemas = [to_arrow_schema(table.schema) for table in tables]

    def load_tables() -> Iterator[KeyedTable]:
        """Deserialize the tables and cache them in the broadcast value, so they are freed when a worker drops it."""
        cache = broadcast_tables.value
        if "packed" in cache:
            table_specs = zip(cache.pop("packed"), row_counts, schemas, strict=True)
            cache["columns"] = [
                KeyedTable.of(map(_deserialize_batch, blocks), *metadata).columns
                for blocks, *metadata in table_specs
            ]
        return map(KeyedTable, cache["columns"])

    return rows.mapInArrow(
        lambda batches: (compute(batch, *load_tables()) for batch in slicer(batches)),
        schema,
    )


def _map_with_joined_rows(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    get_lookup_keys: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    compute: Callable[..., pa.RecordBatch],
    schema: StructType | str,
    slicer: Slicer,
) -> DataFrame:
    serialized = rows.mapInArrow(
        lambda batches: _serialize_batches(slicer(batches)), "data binary"
    )
    slices = materialize(serialized.withColumn("part", monotonically_increasing_id()))
    table_names = [f"table_{index}" for index in range(len(tables))]

    def emit_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, data in zip(batch["part"], batch["data"], strict=True):
                for index, keys in enumerate(
                    map(np.unique, get_lookup_keys(_deserialize_batch(data.as_py())))
                ):
                    id_columns = pa.repeat(slice_id, len(keys)), pa.repeat(
                        index, len(keys)
                    )
                    yield pa.record_batch([*id_columns, keys], ["part", "table", "key"])

    def process_slice(serialized_slice: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        subsets = (
            pa.RecordBatch.from_struct_array(
                lookup_rows[name].combine_chunks().drop_null()
            )
            for name in table_names
        )
        keyed_tables = [
            KeyedTable.of([subset.sort_by("key")], len(subset), subset.schema)
            for subset in subsets
        ]
        return pa.Table.from_batches(
            [
                compute(
                    _deserialize_batch(serialized_slice["data"][0].as_py()),
                    *keyed_tables,
                )
            ]
        )

    lookup_requests = materialize(
        slices.mapInArrow(emit_lookup_requests, "part long, table long, key long")
    )
    matches_per_table = (
        salted_join(
            lookup_requests.where(col("table") == index), table, ["key"], "part"
        ).select("part", struct(*table.columns).alias(table_names[index]))
        for index, table in enumerate(tables)
    )
    matches = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), matches_per_table
    )
    return (
        slices.groupBy("part")
        .cogroup(matches.groupBy("part"))
        .applyInArrow(process_slice, schema)
    )


def _row_bytes(table: DataFrame) -> int:
    return sum(field.type.byte_width for field in to_arrow_schema(table.schema))


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to a single row whose ``data`` column holds a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"data": [sink.getvalue().to_pybytes()]})


def _deserialize_batch(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
