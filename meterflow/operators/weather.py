"""Clean daily weather data and join it to daily meter energy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    when,
)

from meterflow.functions.changes import change_type_after_upsert
from meterflow.functions.parsing import finite_or_null, parse_day, with_pushdown_barrier
from meterflow.operators.readings import drop_incomplete
from meterflow.operators.windows import BY_STATION

# Maps the weather provider's column names to the measure names used by the models.
MEASURE_NAMES = {
    "temp_mean_C": "tavg",
    "temp_min_C": "tmin",
    "temp_max_C": "tmax",
    "precipitation_mm": "prcp",
    "windspeed_10m_max_kmh": "wspd",
}
MEASURES = list(MEASURE_NAMES.values())
# The reports table uses the provider's column names in lower case.
REPORT_COLUMNS = {source.lower(): name for source, name in MEASURE_NAMES.items()}
# Precipitation and wind speed default to 0 when a source does not provide them.
OPTIONAL_MEASURES = ["prcp", "wspd"]
STATION_DAY = ["station_id", "day"]


def normalize_weather(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Return the five measures from the latest report per station and day, with non-finite values set to null.

    Reports with a missing station or an invalid date are dropped. With ``strict``, a report that has
    a station but an invalid date fails the query instead.
    """
    parsed = reports.select(
        "*", with_pushdown_barrier(day=parse_day(col("report_date"), strict))
    )
    latest = [
        finite_or_null(max_by(source, "report_id")).alias(name)
        for source, name in REPORT_COLUMNS.items()
    ]
    return drop_incomplete(parsed, STATION_DAY).groupBy(STATION_DAY).agg(*latest)


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that ``normalize_weather`` drops, with a rejection ``reason``."""
    reason = when(col("station_id").isNull(), "no_station").when(
        parse_day(col("report_date")).isNull(), "bad_date"
    )
    return reports.withColumn("reason", reason).filter(col("reason").isNotNull())


def interpolate_weather(weather: DataFrame) -> DataFrame:
    """Linearly interpolate each station's null measures over time. Missing days are not added."""
    return BY_STATION.interpolate(weather, MEASURES)


def backfill_weather(weather: DataFrame) -> DataFrame:
    """Backfill each station's null measures from the next non-null value. Missing days are not added."""
    return BY_STATION.backfill(weather, MEASURES)


def join_weather(daily: DataFrame, meters: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner-join each meter's daily energy to its station's weather. Days without a weather row are dropped.

    The registry and weather tables both grow with the number of meters, so neither gets a broadcast hint.
    Joining on both station and day avoids skew from stations that serve many meters.
    """
    with_station = daily.join(meters.select("meter_id", "station_id"), "meter_id")
    return with_station.join(weather, STATION_DAY).select(
        "meter_id", "day", "station_id", "energy_kwh", *MEASURES
    )


def compute_weather_coverage(
    daily: DataFrame, meters: DataFrame, weather: DataFrame
) -> DataFrame:
    """Report the days and energy that ``join_weather`` drops for each meter, with the reason in ``status``."""
    registry = meters.select("meter_id", "station_id", lit(True).alias("listed"))
    is_complete = array_size(array_compact(array(*MEASURES))) == len(MEASURES)
    weather_days = weather.select(*STATION_DAY, is_complete.alias("complete"))
    totals = (
        daily.join(registry, "meter_id", "left")
        .join(weather_days, STATION_DAY, "left")
        .groupBy("meter_id", "listed", "station_id")
        .agg(
            count("*").alias("days"),
            count("complete").alias("joined_days"),
            count_if("complete").alias("complete_days"),
            F.sum(
                when(col("complete").isNull(), col("energy_kwh")).otherwise(0.0)
            ).alias("lost_kwh"),
        )
    )
    return totals.select(
        "meter_id",
        _coverage_status(),
        "days",
        "joined_days",
        "complete_days",
        "lost_kwh",
    )


def _coverage_status() -> Column:
    return (
        when(col("listed").isNull(), "unlisted")
        .when(col("station_id").isNull(), "no_station")
        .when(col("joined_days") == 0, "no_weather")
        .when(col("joined_days") < col("days"), "gaps")
        .otherwise("covered")
        .alias("status")
    )


def get_weather_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert, deduplicated to the latest incoming record per station and day.

    Existing rows from the same or a later file are not overwritten, so merges are idempotent and
    order-independent. ``change`` indicates whether the day was in the table before any file was merged.
    """
    latest_first_window = Window.partitionBy(STATION_DAY).orderBy(
        desc("file_id"), desc("line_no")
    )
    latest_records = incoming.withColumn(
        "_rank", row_number().over(latest_first_window)
    ).filter(col("_rank") == 1)
    existing_versions = existing.select(
        *STATION_DAY, col("file_id").alias("_stored_file"), "change"
    )
    return (
        latest_records.join(existing_versions, STATION_DAY, "left")
        .filter(col("_stored_file").isNull() | (col("_stored_file") < col("file_id")))
        .select(
            *STATION_DAY,
            *MEASURES,
            "file_id",
            change_type_after_upsert(col("change")).alias("change")
        )
    )
