"""Row numbers and running aggregates for series that are too large for one task.

A window partitioned by meter would send all of its readings to one task. Instead, rows are range-partitioned
by series key and sort order, which splits a long series into evenly sized *chunks* regardless of skew, even
on a single repeated timestamp. Each chunk is aggregated to one row, a window over those few rows computes
the running value from the preceding chunks, and the result is joined back by chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from meterflow.sources.scratch import materialize

CHUNK, ROW = "_chunk", "_row"
# A chunk ends at a partition boundary or after 2 ** 18 rows.
_CHUNK_BITS = 18


def sort_into_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort the rows and add ``CHUNK``, increasing along each series, and ``ROW``, consecutive within a chunk.

    ``keys`` must not be null and ``order_by`` must have no ties. Range boundaries are sampled, so the
    result is materialized to ensure that all consumers and retries see the same chunks.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    with_row_id = ordered.withColumn(ROW, monotonically_increasing_id())
    return materialize(with_row_id).withColumn(CHUNK, shiftright(ROW, _CHUNK_BITS))


def number_rows(
    chunked: DataFrame, keys: Sequence[str], lookup: DataFrame | None = None
) -> DataFrame:
    """Add a zero-based ``position`` and ``series_rows`` to unfiltered ``sort_into_chunks`` output.

    The columns of ``lookup``, a table with at most one row per series, are added in the same join.
    """
    chunk_stats = chunked.groupBy(*keys, CHUNK).agg(
        count("*").alias("_rows"), F.min(ROW).alias("_first")
    )
    rows_before = coalesce(F.sum("_rows").over(_before(keys, CHUNK)), lit(0))
    series_window = _before(keys, CHUNK).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = chunk_stats.select(
        *keys,
        CHUNK,
        (rows_before - col("_first")).alias("_shift"),
        F.sum("_rows").over(series_window).alias("series_rows"),
    )
    with_offsets = _join_chunk_stats(chunked, offsets, keys, lookup)
    return with_offsets.withColumn("position", col(ROW) + col("_shift")).drop("_shift")


def add_series_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its series, and the series' row count as ``series_rows``."""
    return number_rows(sort_into_chunks(df, keys, order_by), keys).drop(CHUNK, ROW)


def with_preceding_max(
    chunked: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over the series' preceding rows, or null if there is none."""
    chunk_stats = chunked.groupBy(*keys, CHUNK).agg(F.max(value_col).alias(output_col))
    preceding_max = chunk_stats.withColumn(
        output_col, F.max(output_col).over(_before(keys, CHUNK))
    )
    local_max = F.max(value_col).over(_before([*keys, CHUNK], ROW))
    return _join_chunk_stats(chunked, preceding_max, keys, None).withColumn(
        output_col, greatest(col(output_col), local_max)
    )


def _join_chunk_stats(
    chunked: DataFrame,
    chunk_stats: DataFrame,
    keys: Sequence[str],
    lookup: DataFrame | None,
) -> DataFrame:
    if lookup is not None:
        chunk_stats = chunk_stats.join(lookup, list(keys), "left")
    # Materializing the stats gives Spark their size. If they are small, it broadcasts them and avoids
    # shuffling the rows. Otherwise, each join key still covers at most one chunk.
    return chunked.join(materialize(chunk_stats), [*keys, CHUNK])


def _before(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
