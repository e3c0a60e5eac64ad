"""Jobs that clean the weather reports and join them to meter data."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import weather
from meterflow.plans.inputs import Inputs
from meterflow.sources.store import Outputs


def normalize_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the raw reports and deduplicate them to one row per station and day.

    Reports with a missing station or an invalid date are written to ``rejected_reports``. With ``strict``,
    an invalid date fails the job.
    """
    reports_df = Inputs(spark, data_dir).table("weather_daily")
    Outputs(spark, out_dir).write(
        "rejected_reports", weather.rejected_reports(reports_df)
    )
    return weather.normalize_weather(reports_df, strict)


def interpolate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weather values by linear interpolation over elapsed time."""
    return Inputs(spark, data_dir).weather()


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing weather value with the station's next non-null value."""
    return weather.backfill_weather(
        weather.normalize_weather(Inputs(spark, data_dir).table("weather_daily"))
    )


def join_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each meter's daily kWh to its station's weather for that day."""
    return Inputs(spark, data_dir).daily_with_weather()


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days and how much energy the weather join drops for each meter, and why."""
    inputs = Inputs(spark, data_dir)
    return weather.compute_weather_coverage(
        inputs.daily(), inputs.table("meters"), inputs.weather()
    )
