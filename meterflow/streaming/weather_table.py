"""Persisted table of interpolated weather, updated incrementally from downloaded files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from meterflow.functions.changes import KEPT
from meterflow.operators.increments import bucket_partition
from meterflow.operators.weather import (
    MEASURES,
    STATION_DAY,
    interpolate_weather,
    get_weather_upserts,
)
from meterflow.sources import weather_files
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.store import Outputs


class WeatherTable:
    """Weather table ``name`` in ``outputs``, initialized from the normalized ``reports_df`` if it does not exist.

    Each row holds the interpolated measures, with the original values in ``reported``. Rows are partitioned by
    station bucket, since a file can change the interpolated values of any day for its station. Invalid files are
    recorded in ``<name>_rejected_files`` with a rejection reason.
    """

    def __init__(self, outputs: Outputs, name: str, reports_df: DataFrame):
        self.table = outputs.table(name, STATION_DAY, bucket_partition("station_id"))
        self._rejected = outputs.table(f"{name}_rejected_files")
        initial_df = reports_df.withColumns(
            {"file_id": lit(None).cast("long"), "change": lit(KEPT)}
        )
        self.table.initialize(_interpolate_reports(initial_df))

    @scratch_scope()
    def merge(self, files_df: DataFrame, label: str) -> None:
        """Upsert new and revised days from ``files_df``, plus any days whose interpolated values change as a result.

        The highest ``file_id`` takes precedence for each day, so files may arrive out of order. Idempotent per label.
        """
        if label in self.table.labels():
            return
        lines_df = materialize(weather_files.uploaded_lines(files_df))
        if lines_df.isEmpty():
            return
        rejected_df = materialize(weather_files.get_rejected_files(lines_df))
        self._rejected.append(rejected_df, label)
        incoming_df = materialize(
            weather_files.parse_weather_rows(lines_df, rejected_df)
        )
        stations_df = incoming_df.select("station_id").distinct()
        existing_df = materialize(
            self.table.read_near(stations_df).join(
                stations_df, "station_id", "left_semi"
            )
        )
        upserts_df = materialize(get_weather_upserts(existing_df, incoming_df))
        unrevised_df = existing_df.join(upserts_df, STATION_DAY, "left_anti").select(
            *STATION_DAY,
            "reported.*",
            "file_id",
            "change",
            struct(*MEASURES).alias("before"),
        )
        interpolated_df = _interpolate_reports(
            unrevised_df.unionByName(upserts_df, allowMissingColumns=True)
        )
        self.table.upsert(
            interpolated_df.filter(~struct(*MEASURES).eqNullSafe(col("before"))).drop(
                "before"
            ),
            label,
        )


def _interpolate_reports(reports_df: DataFrame) -> DataFrame:
    return interpolate_weather(reports_df.withColumn("reported", struct(*MEASURES)))
