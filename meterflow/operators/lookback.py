"""Lookback windows over meter readings, used as input to the next-minute model.

Storing a window on every row would multiply the data size by the window length. Instead, each series is
split into *blocks* of consecutive readings that overlap by one window. A block is a single row holding a
sorted array of bounded size, and every window is a slice of exactly one block.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    hour,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from meterflow.functions.dates import (
    interval_literal,
    timestamp_ntz_literal,
    month_bounds,
)
from meterflow.functions.measures import power_error
from meterflow.operators.ordering import CHUNK, ROW, number_rows, sort_into_chunks
from meterflow.operators.readings import (
    READING_COLUMNS,
    SERIES_ORDER,
    filter_days,
    slice_month,
)
from meterflow.operators.scaling import BOUNDS, fit_bounds, scaled, inverse_scale
from meterflow.operators.skew import ROWS_PER_SALT, salted_join
from meterflow.operators.splits import holdout_by_fraction
from meterflow.sources.scratch import materialize

LOOK_BACK = 30
BLOCK_ROWS = 1024
BLOCKS_PER_SALT = ROWS_PER_SALT // BLOCK_ROWS
# A live history is seeded with the readings between these offsets (inclusive) before its first reading.
WARM_UP_FROM = timedelta(minutes=30)
WARM_UP_TO = timedelta(minutes=1)


def split_series(
    readings: DataFrame, bounds: DataFrame | None = None, drop_last: bool = True
) -> DataFrame:
    """Number each meter's readings within their train or test split, and add its scaling bounds.

    By default, the bounds are fitted on all of the meter's readings. With ``drop_last``, the last
    reading of each split is dropped so that it never becomes a sample.
    """
    chunked = sort_into_chunks(
        readings.select(READING_COLUMNS), ["meter_id"], SERIES_ORDER
    )
    return _split_chunks(
        chunked, fit_bounds(chunked) if bounds is None else bounds, drop_last
    )


def prepare_bounds_and_blocks(
    readings: DataFrame,
    bounds: DataFrame | None = None,
    carried: Sequence[str] = ("reading_id", "ts"),
) -> tuple[DataFrame, DataFrame]:
    """Return the training inputs: scaling bounds (fitted once unless given) and materialized ``split_series`` blocks.

    ``carried`` lists passthrough columns that only identify predictions, so it can be empty for training alone.
    """
    chunked = sort_into_chunks(
        readings.select(READING_COLUMNS), ["meter_id"], SERIES_ORDER
    )
    bounds = materialize(fit_bounds(chunked)) if bounds is None else bounds
    return bounds, materialize(
        build_history_blocks(
            _split_chunks(chunked, bounds, drop_last=True), carried=carried
        )
    )


def _split_chunks(chunked: DataFrame, bounds: DataFrame, drop_last: bool) -> DataFrame:
    series = holdout_by_fraction(
        number_rows(chunked, ["meter_id"], bounds.select("meter_id", *BOUNDS))
    )
    return (
        series.filter(col("position") < col("series_rows") - 1) if drop_last else series
    )


def has_history() -> Column:
    """Return a predicate for numbered readings that have a full lookback window and so qualify as samples."""
    return col("position") >= LOOK_BACK


def build_history_blocks(
    series: DataFrame,
    keys: Sequence[str] = ("meter_id", "split"),
    carried: Sequence[str] = ("reading_id", "ts"),
    look_back: int = LOOK_BACK,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group numbered series with scaling bounds into blocks: ``keys``, the bounds, ``block`` and ``rows``.

    ``rows`` is a sorted array of structs with ``position``, ``power_kw``, ``scaled`` and the ``carried``
    columns. Its first ``look_back`` entries overlap with the end of the previous block.
    """
    if block_rows < look_back:
        raise ValueError("A block must be at least as long as a history.")
    block_id = floor(col("position") / block_rows)
    in_overlap = (block_id > 0) & (col("position") % block_rows < look_back)
    entry = struct(
        "position", "power_kw", scaled(col("power_kw")).alias("scaled"), *carried
    )
    return (
        series.withColumn(
            "block",
            explode(
                when(in_overlap, array(block_id - 1, block_id)).otherwise(
                    array(block_id)
                )
            ),
        )
        .groupBy(*keys, *BOUNDS, "block")
        .agg(sort_array(collect_list(entry)).alias("rows"))
    )


def split_blocks(blocks: DataFrame, max_samples: int) -> DataFrame:
    """Split blocks into overlapping sub-blocks of up to ``max_samples``. Only a series' first keeps ``block`` 0."""
    starts = sequence(
        lit(0), greatest(size("rows") - LOOK_BACK - 1, lit(0)), lit(max_samples)
    )
    sub_blocks = transform(
        starts, lambda start: F.slice("rows", start + 1, max_samples + LOOK_BACK)
    )
    exploded = blocks.select(
        *(name for name in blocks.columns if name != "rows"),
        posexplode(sub_blocks).alias("_no", "rows"),
    )
    return exploded.withColumn("block", col("block") + col("_no")).drop("_no")


def _explode_blocks(blocks: DataFrame, field: str) -> DataFrame:
    """Explode blocks into ``index`` and ``row``, with ``field`` of all but the last entry as the ``leading`` array."""
    # Catalyst would move a bare ``rows.field`` above the explode, copying the array for every entry.
    leading = F.slice(col("rows")[field], 1, size("rows") - 1)
    return blocks.withColumn("leading", leading).select(
        "*", posexplode("rows").alias("index", "row")
    )


def lookback_windows(blocks: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Return the scaled ``history`` (oldest first) and ``target`` for each reading with a full lookback window."""
    entries = _explode_blocks(blocks, "scaled")
    return entries.filter(col("index") >= look_back).select(
        "row.reading_id",
        "meter_id",
        "row.ts",
        "split",
        F.slice("leading", col("index") - look_back + 1, look_back).alias("history"),
        col("row.scaled").alias("target"),
    )


def unpack_forecasts(blocks: DataFrame) -> DataFrame:
    """Explode blocks into readings with ``actual_kw``, ``previous_kw``, ``predicted_kw`` and ``error_kw``.

    Each block must have a ``forecasts`` array with a scaled prediction for every entry with a full lookback window.
    The first ``LOOK_BACK`` readings of a series have no prediction.
    """
    passthrough_cols = [
        name
        for name in blocks.columns
        if name not in ("rows", "forecasts", "block", *BOUNDS)
    ]
    index = col("index")
    return (
        _explode_blocks(blocks, "power_kw")
        .filter((index >= LOOK_BACK) | (col("block") == 0))
        .select(
            *passthrough_cols,
            "row.*",
            get("leading", index - 1).alias("previous_kw"),
            inverse_scale(get("forecasts", index - LOOK_BACK)).alias("predicted_kw"),
        )
        .withColumnRenamed("power_kw", "actual_kw")
        .withColumn("error_kw", power_error(col("actual_kw"), col("predicted_kw")))
    )


def forecast_in_order(
    chunked: DataFrame, bounds: DataFrame, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Predict each row's ``power_kw`` from the meter's preceding rows, in ``sort_into_chunks`` order.

    ``predict`` is a model's ``predict_blocks``, and ``bounds`` has at most one row per meter.
    """
    numbered = number_rows(chunked, ["meter_id"], bounds.select("meter_id", *BOUNDS))
    passthrough_cols = [
        name
        for name in chunked.columns
        if name not in ("meter_id", "power_kw", CHUNK, ROW)
    ]
    return predict(build_history_blocks(numbered, ["meter_id"], passthrough_cols))


def get_warm_up_readings(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the readings in the warm-up period of each row of ``starts`` (meter_id, start_ts, ...).

    A period spans at most two hour buckets. Only the days containing those buckets are scanned, and only
    readings that match on meter and hour are materialized and compared with the start times.
    """
    period_start = col("start_ts") - interval_literal(WARM_UP_FROM)
    period_end = col("start_ts") - interval_literal(WARM_UP_TO)
    periods = starts.withColumn(
        "_hour", explode(sequence(_epoch_hour(period_start), _epoch_hour(period_end)))
    )
    days = starts.select(
        explode(
            array(period_start, period_end).cast("array<date>").cast("array<string>")
        )
    ).distinct()
    pruned = filter_days(readings, [day for (day,) in days.collect()])
    with_hour = pruned.select(*READING_COLUMNS, _epoch_hour(col("ts")).alias("_hour"))
    candidates = materialize(
        with_hour.join(periods, ["meter_id", "_hour"], "left_semi")
    )
    joined = salted_join(candidates, periods, ["meter_id", "_hour"], "reading_id")
    return joined.filter(col("ts").between(period_start, period_end)).drop("_hour")


def _epoch_hour(ts: Column) -> Column:
    return unix_date(ts.cast("date")) * 24 + hour(ts)


def get_latest_history(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Collect the last ``LOOK_BACK`` ``power_kw`` values of each series into ``history``, oldest first.

    Spark also applies the rank limit before the shuffle, so no task receives an entire series.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    latest = df.withColumn("_age", row_number().over(newest_first)).filter(
        col("_age") <= LOOK_BACK
    )
    oldest_first = sort_array(collect_list(struct("_age", "power_kw")), asc=False)
    return latest.groupBy(*keys).agg(oldest_first["power_kw"].alias("history"))


def warm_start(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Add the warm-up ``readings`` count, ``history`` and a ``ready`` flag (history is full) to ``starts``."""
    keys = ["meter_id", "start_ts"]
    warm_up = materialize(get_warm_up_readings(readings, starts))
    counts = warm_up.groupBy(keys).agg(count("*").alias("readings"))
    histories = counts.join(get_latest_history(warm_up, keys, SERIES_ORDER), keys)
    history = coalesce("history", array().cast("array<double>"))
    return starts.join(histories, keys, "left").withColumns(
        {
            "readings": coalesce("readings", lit(0)),
            "history": history,
            "ready": size(history) == LOOK_BACK,
        }
    )


def forecast_month(
    readings: DataFrame,
    bounds: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    month: str,
) -> DataFrame:
    """Simulate live predictions for a ``yyyy-MM`` month, with a fresh warm-up before each meter's first reading."""
    month_readings = slice_month(readings, month).select(READING_COLUMNS)
    starts = materialize(
        month_readings.groupBy("meter_id").agg(F.min("ts").alias("start_ts"))
    )
    # A warm-up period can only contain readings if it extends into the previous month.
    early_starts = starts.filter(
        col("start_ts")
        < timestamp_ntz_literal(month_bounds(month)[0]) + interval_literal(WARM_UP_FROM)
    )
    series = month_readings.unionByName(
        get_warm_up_readings(readings, early_starts).drop("start_ts")
    )
    forecasts = forecast_in_order(
        sort_into_chunks(series, ["meter_id"], SERIES_ORDER), bounds, predict
    )
    return slice_month(forecasts, month).select(
        "reading_id", "meter_id", "ts", "actual_kw", "predicted_kw", "error_kw"
    )
