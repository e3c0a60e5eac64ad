"""Jobs that profile, order, filter and aggregate each meter's readings."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.functions.dates import date_parts, month_bounds, weekday_flag
from meterflow.operators import quality, readings, resample
from meterflow.operators.ordering import add_series_positions
from meterflow.plans.inputs import Inputs
from meterflow.sources.store import Outputs


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter's raw rows: time range and counts of invalid, duplicate and late-arriving rows."""
    return quality.profile_series(
        readings.parse_readings(Inputs(spark, data_dir).table("meter_readings"))
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each meter's readings, which lower daily totals and make lookback windows span more time."""
    return quality.find_reading_gaps(Inputs(spark, data_dir).readings())


def ordered_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each meter's readings in time order, and add date parts and a weekday flag."""
    ordered = add_series_positions(
        Inputs(spark, data_dir).readings(), ["meter_id"], readings.SERIES_ORDER
    )
    return ordered.select(
        "reading_id", "meter_id", "position", "ts", "power_kw"
    ).withColumns({**date_parts(col("ts")), "weekday": weekday_flag(col("ts"))})


def slice_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01 00:00:00",
    end: str = "2024-07-01 00:00:00",
    prepared_dir: str | None = None,
) -> DataFrame:
    """Return all meters' readings from ``start`` to ``end`` inclusive."""
    return Inputs(spark, data_dir, prepared_dir).readings_between(start, end)


def slice_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "2024-11",
    prepared_dir: str | None = None,
) -> DataFrame:
    """Return all meters' readings for one calendar month."""
    return Inputs(spark, data_dir, prepared_dir).readings_between(*month_bounds(month))


def daily_energy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Aggregate each meter's readings into a gap-filled daily kWh series and write it to ``daily_energy``."""
    return Outputs(spark, out_dir).write(
        "daily_energy", Inputs(spark, data_dir, prepared_dir).daily()
    )


def daily_mean_power(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Compute each meter's daily mean power, leaving days without readings null."""
    return resample.resample_daily_mean(
        resample.compute_daily_totals(Inputs(spark, data_dir, prepared_dir).readings())
    )


def monthly_energy(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Sum each meter's kWh per calendar month and report data coverage."""
    return resample.compute_monthly_totals(
        Inputs(spark, data_dir, prepared_dir).daily()
    )


def period_total(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-06-30",
    prepared_dir: str | None = None,
) -> DataFrame:
    """Sum each meter's kWh over an inclusive date range, such as a billing period.

    The raw archive requires a full scan to find each meter's first and last day. With prepared tables, only the
    months in the period are read.
    """
    inputs = Inputs(spark, data_dir, prepared_dir)
    if not prepared_dir:
        return resample.compute_period_totals(inputs.readings(), start, end)
    period_readings = inputs.readings_between(start, f"{end} {time.max}")
    return resample.compute_period_totals(
        period_readings, start, end, inputs.prepared("meter_spans")
    )
