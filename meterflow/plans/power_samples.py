"""Jobs that scale, split and window readings for the next-minute forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from meterflow.operators import lookback, scaling, splits
from meterflow.operators.ordering import add_series_positions
from meterflow.operators.readings import (
    READING_COLUMNS,
    SERIES_ORDER,
    filter_valid_messages,
)
from meterflow.operators.sample_blocks import build_sample_blocks
from meterflow.plans.inputs import Inputs
from meterflow.sources.scratch import materialize
from meterflow.sources.store import Outputs


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale each meter's power to [0, 1] and write the bounds to ``scaling_bounds``."""
    readings = Inputs(spark, data_dir).stored_readings()
    bounds = Outputs(spark, out_dir).write(
        "scaling_bounds", scaling.fit_bounds(readings)
    )
    row_counts = bounds.select("meter_id", col("readings").alias("count"))
    scaled = scaling.scale_power(readings, bounds, "reading_id", row_counts)
    return scaled.select(*READING_COLUMNS, *scaling.BOUNDS, "scaled")


def scale_feed_with_saved_bounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale the feed with the archive's bounds, apply the inverse transform, and flag power outside the fitted range.

    The bounds are loaded from ``scaling_bounds``. If that table does not exist, they are fitted and saved first.
    """
    inputs = Inputs(spark, data_dir)
    bounds = (
        Outputs(spark, out_dir)
        .table("scaling_bounds")
        .initialize(scaling.fit_bounds(inputs.readings()))
    )
    row_counts = inputs.table("meter_feed").groupBy("meter_id").count()
    return scaling.scale_power(
        inputs.messages(), bounds, "message_id", row_counts
    ).select(
        "message_id",
        "meter_id",
        "power_kw",
        "scaled",
        scaling.inverse_scale(col("scaled")).alias("restored_kw"),
        (~col("power_kw").between(col("min_kw"), col("max_kw"))).alias("out_of_range"),
    )


def holdout_by_fraction(
    spark: SparkSession, data_dir: str, train: float = splits.TRAIN_FRACTION
) -> DataFrame:
    """Split each meter's readings chronologically into train (the first 80% by default) and test sets."""
    ordered = add_series_positions(
        Inputs(spark, data_dir).readings().drop("power_kw"), ["meter_id"], SERIES_ORDER
    )
    return splits.holdout_by_fraction(ordered, train).select(
        "reading_id", "meter_id", "ts", "split"
    )


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each scaled reading with the 30 preceding readings in its meter's train or test split."""
    return lookback.lookback_windows(
        build_sample_blocks(Inputs(spark, data_dir).stored_readings())
    )


def warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each live meter's 30-value lookback window from archived readings."""
    inputs = Inputs(spark, data_dir)
    messages = filter_valid_messages(inputs.table("meter_feed"))
    start_times = messages.groupBy("meter_id").agg(
        min_by("ts", "message_id").alias("start_ts")
    )
    return lookback.warm_start(inputs.readings(), materialize(start_times))
