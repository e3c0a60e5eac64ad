"""Resample minute-level readings to daily and monthly aggregates."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    row_number,
    trunc,
    when,
)

from meterflow.functions.dates import month_label
from meterflow.functions.measures import mean_power, power_to_energy
from meterflow.operators.calendar_chunks import CALENDAR_CHUNK, CalendarChunks

EMPTY_DAY = {"readings": 0, "energy_kwh": 0.0}
RECENT_DAYS = 180


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute the ``readings`` count and ``energy_kwh`` for each meter and day with data."""
    return readings.groupBy("meter_id", col("ts").cast("date").alias("day")).agg(
        count("*").alias("readings"),
        power_to_energy(F.sum("power_kw")).alias("energy_kwh"),
    )


def get_date_ranges(daily: DataFrame) -> DataFrame:
    """Return each meter's ``first_day`` and ``last_day``."""
    return daily.groupBy("meter_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def explode_range_endpoints(date_ranges: DataFrame) -> DataFrame:
    """Explode each ``get_date_ranges`` row into two (``meter_id``, ``day``) rows, one per endpoint."""
    return date_ranges.select(
        "meter_id", explode(array("first_day", "last_day")).alias("day")
    )


def fill_missing_days(
    daily: DataFrame,
    fill_values: Mapping[str, Any],
    chunks: CalendarChunks | None = None,
) -> DataFrame:
    """Add a row with ``fill_values`` for each missing day in a meter's date range.

    Each row is expanded up to the day before the next row, which avoids a calendar join. Long gaps are distributed
    across tasks. With ``chunks``, the output stays partitioned by chunk, so windows over them need no extra shuffle.
    """
    next_day = lead("day").over(Window.partitionBy("meter_id").orderBy("day"))
    intervals = daily.withColumn(
        "last_day", coalesce(date_sub(next_day, 1), "day")
    ).withColumnRenamed("day", "first_day")
    is_original = col("day") == col("first_day")
    filled_cols = (
        when(is_original, col(name)).otherwise(value).alias(name)
        for name, value in fill_values.items()
    )
    chunked = (
        (chunks or CalendarChunks())
        .expand(intervals)
        .select("meter_id", "day", *filled_cols, CALENDAR_CHUNK)
    )
    return chunked if chunks else chunked.drop(CALENDAR_CHUNK)


def resample_daily_sum(
    totals: DataFrame, chunks: CalendarChunks | None = None
) -> DataFrame:
    """Fill missing days in ``compute_daily_totals`` output with 0. Partial days are not rescaled."""
    return fill_missing_days(totals, EMPTY_DAY, chunks)


def compute_daily_means(totals: DataFrame) -> DataFrame:
    """Compute ``mean_kw`` for each row of ``compute_daily_totals`` output."""
    return totals.select(
        "meter_id",
        "day",
        mean_power(col("energy_kwh"), col("readings")).alias("mean_kw"),
    )


def resample_daily_mean(totals: DataFrame) -> DataFrame:
    """Compute daily mean power, filling missing days with null."""
    return fill_missing_days(compute_daily_means(totals), {"mean_kw": None})


def compute_monthly_totals(daily: DataFrame) -> DataFrame:
    """Compute the day count, observed day count and total kWh per meter and ``yyyy-MM`` month."""
    return daily.groupBy("meter_id", month_label(col("day")).alias("month")).agg(
        count("*").alias("days"),
        count_if(col("readings") > 0).alias("observed_days"),
        F.sum("energy_kwh").alias("energy_kwh"),
    )


def compute_period_totals(
    readings: DataFrame, start: str, end: str, date_ranges: DataFrame | None = None
) -> DataFrame:
    """Compute each meter's total kWh and day count from day ``start`` to day ``end`` inclusive.

    Only days between a meter's first and last reading are counted. If ``date_ranges`` from ``get_date_ranges``
    is provided, ``readings`` only needs to cover the period.
    """
    dated = readings.select("meter_id", col("ts").cast("date").alias("day"), "power_kw")
    if date_ranges is not None:
        dated = dated.unionByName(
            explode_range_endpoints(date_ranges), allowMissingColumns=True
        )
    start_date = lit(start).cast("date")
    end_date = lit(end).cast("date")
    power_in_period = when(
        col("day").between(start_date, end_date), col("power_kw")
    ).otherwise(0.0)
    totals = dated.groupBy("meter_id").agg(
        (
            datediff(least(F.max("day"), end_date), greatest(F.min("day"), start_date))
            + 1
        )
        .cast("long")
        .alias("days"),
        power_to_energy(F.sum(power_in_period)).alias("energy_kwh"),
    )
    return totals.filter(col("days") > 0)


def get_recent_months(daily: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return full-month totals for the months that overlap each meter's last ``days`` days.

    ``is_default`` marks the second-to-last month (usually the latest complete one), or
    the only month.
    """
    months = daily.groupBy("meter_id", trunc("day", "month").alias("month_start")).agg(
        count("*").alias("days"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.max("day").alias("_last_day"),
    )
    newest_first = Window.partitionBy("meter_id").orderBy(desc("month_start"))
    rank = row_number().over(newest_first)
    is_only_month = (rank == 1) & lead("month_start").over(newest_first).isNull()
    return (
        months.withColumn(
            "_since", date_sub(first("_last_day").over(newest_first), days)
        )
        .filter(col("_last_day") >= col("_since"))
        .select(
            "meter_id",
            month_label(col("month_start")).alias("month"),
            ((rank == 2) | is_only_month).alias("is_default"),
            "month_start",
            "days",
            "energy_kwh",
        )
    )
