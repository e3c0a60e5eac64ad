"""Chronological train/test splits per meter."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count_if, date_sub, lit, when

from meterflow.operators.skew import salted_join
from meterflow.operators.windows import BY_METER

TRAIN, TEST = "train", "test"
BASE_HOLDOUT_DAYS = 365
WEATHER_HOLDOUT_DAYS = 180
TRAIN_FRACTION = 0.8


def is_train() -> Column:
    return col("split") == TRAIN


def is_test() -> Column:
    return col("split") == TEST


def holdout_by_time(
    labelled: DataFrame, days: int, last_days: DataFrame | None = None
) -> DataFrame:
    """Add ``cutoff_day`` (``days`` before the meter's last day) and ``split`` (test after the cutoff).

    If ``last_days`` provides each meter's ``last_day`` and ``count`` of days, a salted join replaces
    the window so that a long series is not processed by a single task.
    """
    if last_days is None:
        with_last_day = labelled.withColumn("last_day", BY_METER.last_day())
    else:
        with_last_day = salted_join(
            labelled, last_days.drop("count"), ["meter_id"], "day", sizes=last_days
        )
    cutoff = date_sub("last_day", days)
    split = when(col("day") <= cutoff, TRAIN).otherwise(TEST)
    return with_last_day.withColumns({"cutoff_day": cutoff, "split": split}).drop(
        "last_day"
    )


def train_rows(series_rows: Column, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return the number of training rows: ``train_fraction`` of ``series_rows``, rounded down."""
    ratio = Fraction(train_fraction).limit_denominator(10_000)
    return call_function("div", series_rows * ratio.numerator, lit(ratio.denominator))


def holdout_by_fraction(
    numbered: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` to ``number_rows`` output: the first ``train_fraction`` of each series (rounded down) is train.

    ``position`` and ``series_rows`` are recomputed relative to each split.
    """
    position = col("position")
    series_rows = col("series_rows")
    train_size = train_rows(series_rows, train_fraction)
    is_train_row = position < train_size
    return numbered.withColumns(
        {
            "split": when(is_train_row, TRAIN).otherwise(TEST),
            "position": when(is_train_row, position).otherwise(position - train_size),
            "series_rows": when(is_train_row, train_size).otherwise(
                series_rows - train_size
            ),
        }
    )


def count_split_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Count ``train_rows`` and ``test_rows``, overall or grouped by ``keys``."""
    return df.groupBy(*keys).agg(
        count_if(is_train()).alias("train_rows"), count_if(is_test()).alias("test_rows")
    )


def check_holdout_readiness(
    meter_ids: DataFrame,
    labelled: DataFrame,
    days: int,
    last_days: DataFrame | None = None,
) -> DataFrame:
    """Return the split sizes for each of ``meter_ids`` and a ``status`` showing whether it has training rows."""
    split_counts = count_split_rows(
        holdout_by_time(labelled, days, last_days), "meter_id", "cutoff_day"
    )
    status = when(col("cutoff_day").isNull(), "empty").when(
        col("train_rows") == 0, "no_train"
    )
    return (
        meter_ids.join(split_counts, "meter_id", "left")
        .fillna(0, ["train_rows", "test_rows"])
        .withColumn("status", status.otherwise("ready"))
    )
