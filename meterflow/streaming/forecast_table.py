"""Latest 30-day forecast per meter, kept in sync with the daily kWh and weather tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, collect_list, datediff

from meterflow.operators.features import LAG_DAYS, get_feature_lookback_days
from meterflow.operators.increments import METER_DAY
from meterflow.operators.skew import salted_join
from meterflow.operators.weather import join_weather
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.store import Outputs, StoredTable
from meterflow.streaming.daily_table import DailyTable


class ForecastTable:
    """Forecast table ``name`` in ``outputs``. ``forecast_fn`` maps ``join_weather`` output to one row per meter.

    A meter's forecast origin is its latest day with weather data. Daily and weather rows are never deleted, so an
    origin can only move to a day that has just changed, and only its 31-day lookback window has to be read.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        daily_table: DailyTable,
        weather_table: StoredTable,
        meters: DataFrame,
        forecast_fn: Callable[[DataFrame], DataFrame],
    ):
        self._daily = daily_table
        self._weather = weather_table
        self._forecast = forecast_fn
        self._meters = meters.select("meter_id", "station_id")
        self.table = outputs.table(name, ["meter_id"])
        if not self.table.exists():
            self.table.replace(
                forecast_fn(
                    join_weather(daily_table.table.read(), meters, weather_table.read())
                )
            )

    @scratch_scope()
    def catch_up(self) -> None:
        """Recompute the forecasts affected by unprocessed changes to the daily and weather tables."""
        for source, get_affected in (self._daily.table, self._days_with_weather), (
            self._weather,
            self._days_in_spans,
        ):
            for label in source.labels(missing_from=self.table):
                self.table.upsert(
                    self._renewed(materialize(get_affected(source.read_label(label)))),
                    label,
                )

    def _days_with_weather(self, changes_df: DataFrame) -> DataFrame:
        """Return each changed meter and its latest changed day with weather data, or null if there is none."""
        with_weather_df = self._joined(changes_df, near=changes_df).select(METER_DAY)
        return _get_latest_days(
            changes_df.select("meter_id").unionByName(
                with_weather_df, allowMissingColumns=True
            )
        )

    def _days_in_spans(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest changed weather day in the date range of each meter whose features may be affected."""
        station_days_df = changes_df.groupBy("station_id").agg(
            collect_list("day").alias("days")
        )
        meter_days_df = salted_join(
            self._meters, station_days_df, ["station_id"], "meter_id"
        )
        in_span = F.filter(
            "days", lambda day: day.between(col("first_day"), col("last_day"))
        )
        latest_df = meter_days_df.join(self._daily.spans.read(), "meter_id").select(
            "meter_id", array_max(in_span).alias("day")
        )
        age_days = datediff(coalesce("origin_day", "day"), "day")
        return (
            latest_df.join(self._origins(), "meter_id", "left")
            .filter(age_days <= max(LAG_DAYS.values()))
            .select(METER_DAY)
        )

    def _renewed(self, candidates_df: DataFrame) -> DataFrame:
        origins_df = self._origins().join(candidates_df, "meter_id", "left_semi")
        lookback_df = materialize(
            get_feature_lookback_days(
                _get_latest_days(candidates_df.union(origins_df)).dropna()
            )
        )
        daily_df = self._daily.table.read_near(lookback_df).join(
            lookback_df, METER_DAY, "left_semi"
        )
        return self._forecast(self._joined(daily_df, near=lookback_df))

    def _joined(self, daily_df: DataFrame, near: DataFrame) -> DataFrame:
        return join_weather(
            daily_df,
            self._meters,
            self._weather.read_near(near.join(self._meters, "meter_id")),
        )

    def _origins(self) -> DataFrame:
        return self.table.read().select("meter_id", "origin_day")


def _get_latest_days(df: DataFrame) -> DataFrame:
    return df.groupBy("meter_id").agg(F.max("day").alias("day"))
