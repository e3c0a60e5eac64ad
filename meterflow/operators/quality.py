"""Per-meter data quality profiling and gap detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    hour,
    inline,
    lag,
    lit,
    minute,
    second,
    size,
    sort_array,
    when,
    zeroifnull,
)

from meterflow.functions.dates import interval_literal, seconds_between


def profile_series(
    parsed: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each meter's row counts, time range and data quality counts from ``parse_readings`` output."""
    valid_ts = when(col("power_kw").isNotNull(), col("ts"))
    day = valid_ts.cast("date").alias("day")
    # Timestamps that differ only in their minute share one 60-bit mask, so distinct timestamps are counted
    # without shuffling every reading.
    partial_stats = (
        parsed.filter(col("meter_id").isNotNull())
        .groupBy("meter_id", day, hour(valid_ts), second(valid_ts))
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("ts").isNull()).alias("bad_times"),
            count_if(col("power_kw").isNull()).alias("bad_powers"),
            count(valid_ts).alias("valid_rows"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
            bit_or(
                call_function("shiftleft", lit(1).cast("long"), minute(valid_ts))
            ).alias("minutes"),
            count_if(
                col("received_at") > valid_ts + interval_literal(late_after)
            ).alias("late_rows"),
        )
    )
    return partial_stats.groupBy("meter_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("raw_rows", "bad_times", "bad_powers", "valid_rows")
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count_distinct("day").alias("days"),
        F.sum(col("valid_rows") - zeroifnull(bit_count("minutes"))).alias(
            "repeated_rows"
        ),
        F.sum("late_rows").alias("late_rows"),
    )


def find_reading_gaps(readings: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Return each meter's pairs of consecutive timestamps that are more than ``threshold_seconds`` apart.

    Gaps are detected within each day, which has at most 86,400 distinct whole-second timestamps, and
    between one day's last timestamp and the next observed day's first.
    """
    daily_timestamps = readings.groupBy(
        "meter_id", col("ts").cast("date").alias("day")
    ).agg(sort_array(collect_set("ts")).alias("times"))
    n_pairs = size("times") - 1
    adjacent_pairs = arrays_zip(
        F.slice("times", 1, n_pairs), F.slice("times", 2, n_pairs)
    )
    within_days = daily_timestamps.select(
        "meter_id", inline(adjacent_pairs).alias("before_ts", "after_ts")
    )
    across_days = daily_timestamps.select(
        "meter_id",
        "day",
        array_min("times").alias("after_ts"),
        array_max("times").alias("last_ts"),
    ).select(
        "meter_id",
        lag("last_ts")
        .over(Window.partitionBy("meter_id").orderBy("day"))
        .alias("before_ts"),
        "after_ts",
    )
    days_apart = datediff(col("after_ts").cast("date"), col("before_ts").cast("date"))
    return (
        within_days.unionByName(across_days)
        .withColumn("gap_seconds", seconds_between(col("before_ts"), col("after_ts")))
        .filter(col("gap_seconds") > threshold_seconds)
        .withColumn("empty_days", greatest(days_apart - 1, lit(0)))
    )
