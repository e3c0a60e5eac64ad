"""Loaders for the cleaned input tables and saved models used by the jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.errors import MissingInputError
from meterflow.models.anomaly import AnomalyModel
from meterflow.models.energy import EnergyModel
from meterflow.models.power import PowerModel
from meterflow.operators.calendar_chunks import CalendarChunks
from meterflow.operators.features import deduplicate_requests
from meterflow.operators.readings import (
    READING_COLUMNS,
    prefilter_raw_by_date,
    filter_time_range,
    deduplicate_valid_messages,
    parse_valid_readings,
)
from meterflow.operators.resample import compute_daily_totals, resample_daily_sum
from meterflow.operators.weather import (
    interpolate_weather,
    join_weather,
    normalize_weather,
)
from meterflow.sources.folders import Location
from meterflow.sources.scratch import materialize
from meterflow.sources.store import StoredTable
from meterflow.sources.tables import read_table, table_location

# Tables that store the active models alongside the input data.
MODEL_TABLES = {
    "energy": "energy_model_trees",
    "anomaly": "anomaly_model_trees",
    "power": "power_model_units",
}


class Inputs:
    """Lazy access to the tables in ``data_dir``.

    ``prepared_dir`` is an output directory of ``prepare_serving_data``. If set, the minute series, its scaling
    bounds and the daily table with weather are read from there instead of reparsing the raw archive.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, prepared_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.prepared_dir = prepared_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without cleaning it."""
        return read_table(self.spark, self.data_dir, name)

    def prepared(self, name: str) -> DataFrame:
        """Read a table written by ``prepare_serving_data``."""
        table = StoredTable(
            self.spark, str(Location(self.spark, self.prepared_dir) / name)
        )
        if not table.exists():
            raise MissingInputError(
                f"{self.prepared_dir} lacks the prepared table {name}. Run prepare_serving_data."
            )
        return table.read()

    def readings(self) -> DataFrame:
        """Return the archive's valid minute-level readings."""
        if self.prepared_dir:
            return self.prepared("minute_series").select(READING_COLUMNS)
        return parse_valid_readings(self.table("meter_readings"))

    def readings_between(self, start: str | datetime, end: str | datetime) -> DataFrame:
        """Return readings from ``start`` to ``end`` inclusive. Other months are pruned on read or before parsing."""
        if self.prepared_dir:
            return filter_time_range(self.prepared("minute_series"), start, end).select(
                READING_COLUMNS
            )
        return filter_time_range(
            parse_valid_readings(
                prefilter_raw_by_date(self.table("meter_readings"), start, end)
            ),
            start,
            end,
        )

    def stored_readings(self) -> DataFrame:
        """Return materialized ``readings`` so that jobs that scan them repeatedly parse them only once."""
        return self.readings() if self.prepared_dir else materialize(self.readings())

    def prepared_bounds(self) -> DataFrame | None:
        """Return each meter's precomputed scaling bounds, or None if ``prepared_dir`` is not set."""
        return self.prepared("scaling_bounds") if self.prepared_dir else None

    def messages(self) -> DataFrame:
        """Return the valid, deduplicated feed messages."""
        return deduplicate_valid_messages(self.table("meter_feed"))

    def requests(self) -> DataFrame:
        """Return the deduplicated forecast requests."""
        return deduplicate_requests(self.table("forecast_requests"))

    def daily(self, chunks: CalendarChunks | None = None) -> DataFrame:
        """Return the archive's gap-filled daily kWh, computed in ``chunks`` if given."""
        return resample_daily_sum(compute_daily_totals(self.readings()), chunks)

    def weather(self) -> DataFrame:
        """Return interpolated daily weather per station. Used by both training and serving."""
        return interpolate_weather(normalize_weather(self.table("weather_daily")))

    def daily_with_weather(self, daily_energy: DataFrame | None = None) -> DataFrame:
        """Join ``daily_energy`` (by default, the archive's daily totals) with each meter's weather."""
        if self.prepared_dir and daily_energy is None:
            return self.prepared("daily_with_weather")
        return join_weather(
            self.daily() if daily_energy is None else daily_energy,
            self.table("meters"),
            self.weather(),
        )

    def model_path(self, model_type: str) -> str:
        return str(table_location(self.spark, self.data_dir, MODEL_TABLES[model_type]))

    def energy_model(self, path: str | None = None) -> EnergyModel:
        return EnergyModel.load(self.spark, path or self.model_path("energy"))

    def anomaly_model(self, path: str | None = None) -> AnomalyModel:
        return AnomalyModel.load(self.spark, path or self.model_path("anomaly"))

    def power_model(self, path: str | None = None) -> PowerModel:
        return PowerModel.load(self.spark, path or self.model_path("power"))
