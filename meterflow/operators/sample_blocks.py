"""Build next-minute sample blocks for an entire archive with a single shuffle of the readings.

The readings are range-partitioned and sorted. Each task splits its rows for a meter (a *part*) into runs, each prefixed
with the 30 preceding readings. Most parts are complete series and need no further context. Parts at a partition
boundary exchange one summary each: their row count, min and max power, and last 30 readings.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    struct,
    transform,
    when,
)

from meterflow.functions.parsing import with_pushdown_barrier
from meterflow.operators.lookback import BLOCK_ROWS, BLOCKS_PER_SALT, LOOK_BACK
from meterflow.operators.readings import SERIES_ORDER
from meterflow.operators.scaling import BOUNDS, scaled
from meterflow.operators.skew import salted_join
from meterflow.operators.splits import TEST, TRAIN, train_rows
from meterflow.sources.scratch import materialize

# Approximate limit on the readings a task buffers. A meter that exceeds it is split into multiple parts.
PART_ROWS = 1 << 21
# Broadcast up to this many part summaries; above that, fall back to a shuffle join.
MAX_BROADCAST_PARTS = 500_000

_PART = ["meter_id", "slice"]
_LISTS = ["reading_id", "ts", "power_kw"]
# Excluding its lookback prefix, a run covers offsets [``first``, ``end``) within its part. ``tail`` is set only on the
# last run of a part that may not be a complete series.
_RUNS = """
    meter_id long, slice long, part_rows long, min_kw double, max_kw double, first long, end long, tail array<double>,
    reading_id array<long>, ts array<timestamp_ntz>, power_kw array<double>
"""


def build_sample_blocks(
    readings: DataFrame, bounds: DataFrame | None = None, drop_last: bool = True
) -> DataFrame:
    """Build blocks with the same samples as ``build_history_blocks(split_series(...))`` but different boundaries.

    ``readings`` is scanned twice, the first time to sample the range partition boundaries.
    """
    sort_cols = ["meter_id", *SERIES_ORDER]
    typed = readings.select(
        col("meter_id").cast("long"), col("reading_id").cast("long"), "ts", "power_kw"
    )
    ordered = typed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    runs = materialize(
        ordered.mapInArrow(
            partial(_split_partition, part_rows=PART_ROWS, run_rows=BLOCK_ROWS), _RUNS
        )
    )
    summaries = materialize(_compute_part_context(runs.filter(col("tail").isNotNull())))
    summaries = (
        broadcast(summaries) if summaries.count() <= MAX_BROADCAST_PARTS else summaries
    )
    enriched_runs = runs.join(summaries, _PART, "left").withColumns(
        {
            "before": coalesce("before", lit(0)),
            "series_rows": coalesce("series_rows", "part_rows"),
            **{name: coalesce(f"series_{name}", name) for name in BOUNDS},
        }
    )
    if bounds is not None:
        without_bounds = enriched_runs.drop(*BOUNDS)
        meter_bounds = bounds.select("meter_id", *BOUNDS)
        run_counts = runs.groupBy("meter_id").count()
        enriched_runs = salted_join(
            without_bounds,
            meter_bounds,
            ["meter_id"],
            "first",
            "left",
            run_counts,
            BLOCKS_PER_SALT,
        )
    return _build_blocks_per_split(enriched_runs, drop_last)


def _split_partition(
    batches: Iterator[pa.RecordBatch], part_rows: int, run_rows: int
) -> Iterator[pa.RecordBatch]:
    """Buffer readings until the meter changes or ``part_rows`` is reached, then split each slice into runs."""
    buffer = []
    slice_id = TaskContext.get().partitionId() << 32
    open_start = True
    for batch in batches:
        meter_ids = batch["meter_id"].to_numpy()
        if buffer and buffer[0]["meter_id"][0].as_py() != meter_ids[-1]:
            rows = pa.concat_batches([*buffer, batch])
            last_meter_start = int(
                rows["meter_id"].to_numpy().searchsorted(meter_ids[-1])
            )
            yield _split_into_runs(
                rows[:last_meter_start], slice_id, open_start, False, run_rows
            )
            buffer = []
            batch = rows[last_meter_start:]
            slice_id = slice_id + 1
            open_start = False
        elif sum(map(len, buffer)) >= part_rows:
            yield _split_into_runs(
                pa.concat_batches(buffer), slice_id, open_start, True, run_rows
            )
            buffer = []
            slice_id = slice_id + 1
            open_start = True
        buffer.append(batch)
    if buffer:
        yield _split_into_runs(
            pa.concat_batches(buffer), slice_id, open_start, True, run_rows
        )


def _split_into_runs(
    rows: pa.RecordBatch, slice_id: int, open_start: bool, open_end: bool, run_rows: int
) -> pa.RecordBatch:
    """Split a slice of sorted readings into runs.

    ``open_start`` means the first meter may have earlier readings, and ``open_end`` that the last may have later ones.
    """
    meter_ids = rows["meter_id"].to_numpy()
    power = rows["power_kw"].to_numpy()
    part_starts = np.append(0, np.flatnonzero(meter_ids[1:] != meter_ids[:-1]) + 1)
    part_sizes = np.diff(part_starts, append=len(rows))
    n_runs = -(-part_sizes // run_rows)
    part_index = np.repeat(np.arange(len(part_sizes)), n_runs)
    first = _segment_indices(n_runs) * run_rows
    end = np.minimum(first + run_rows, part_sizes[part_index])
    is_open = (part_index == 0) & open_start | (part_index == part_index[-1]) & open_end
    has_tail = is_open & (end == part_sizes[part_index])

    def build_list_array(
        name: str, start: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        values = rows[name].take(
            np.repeat(part_starts[part_index] + start, end - start)
            + _segment_indices(end - start)
        )
        offsets = pa.array(np.append(0, np.cumsum(end - start)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, values, mask=None if null_mask is None else pa.array(null_mask)
        )

    return pa.record_batch(
        {
            "meter_id": meter_ids[part_starts][part_index],
            "slice": np.full(len(part_index), slice_id),
            "part_rows": part_sizes[part_index],
            "min_kw": np.minimum.reduceat(power, part_starts)[part_index],
            "max_kw": np.maximum.reduceat(power, part_starts)[part_index],
            "first": first,
            "end": end,
            "tail": build_list_array(
                "power_kw", np.maximum(end - LOOK_BACK * has_tail, 0), ~has_tail
            ),
            **{
                name: build_list_array(name, np.maximum(first - LOOK_BACK, 0))
                for name in _LISTS
            },
        }
    )


def _segment_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _compute_part_context(parts: DataFrame) -> DataFrame:
    """Compute each part's row offset and preceding readings, plus the row count and bounds of its series."""
    ordered_window = Window.partitionBy("meter_id").orderBy("slice")
    series_window = Window.partitionBy("meter_id")
    preceding_tails = flatten(
        collect_list("tail").over(ordered_window.rowsBetween(-LOOK_BACK, -1))
    )
    return parts.select(
        *_PART,
        F.sum("part_rows")
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.slice(reverse(preceding_tails), 1, LOOK_BACK).alias("newest_before"),
        F.sum("part_rows").over(series_window).alias("series_rows"),
        F.min("min_kw").over(series_window).alias("series_min_kw"),
        F.max("max_kw").over(series_window).alias("series_max_kw"),
    )


def _build_blocks_per_split(runs: DataFrame, drop_last: bool) -> DataFrame:
    """Build a block for each split in which a run has samples. Offsets are relative to the start of the part."""
    part_offset = col("before")
    series_rows = col("series_rows")
    is_train = col("split") == TRAIN
    split_start = when(is_train, 0).otherwise(train_rows(series_rows)) - part_offset
    split_end = (
        when(is_train, train_rows(series_rows)).otherwise(series_rows)
        - part_offset
        - int(drop_last)
    )
    clipped_runs = runs.withColumn("split", explode(lit([TRAIN, TEST]))).withColumns(
        {
            "split_start": split_start,
            "listed_from": greatest(col("first") - LOOK_BACK, lit(0)),
            "first": greatest(col("first") - LOOK_BACK, split_start),
            "end": least("end", split_end),
        }
    )

    def build_entry(offset: Column) -> Column:
        index = (offset - col("listed_from")).cast("int")
        power = coalesce(get("power_kw", index), get("newest_before", -1 - index))
        return struct(
            (offset - col("split_start")).alias("position"),
            power.alias("power_kw"),
            scaled(power).alias("scaled"),
            *(get(name, index).alias(name) for name in ("reading_id", "ts")),
        )

    return clipped_runs.filter(col("end") - col("first") > LOOK_BACK).select(
        "meter_id",
        "split",
        *BOUNDS,
        (col("first") - col("split_start")).alias("block"),
        with_pushdown_barrier(
            rows=transform(sequence("first", col("end") - 1), build_entry)
        ),
    )
