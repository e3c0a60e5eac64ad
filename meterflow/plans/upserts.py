"""Jobs that upsert new and late-arriving data into stored tables. Each is idempotent and safe to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterflow.functions.changes import KEPT
from meterflow.functions.dates import timestamp_ntz_literal
from meterflow.operators.features import training_table
from meterflow.operators.increments import (
    METER_DAY,
    days_in_reach,
    month_partition,
    partition_days,
    training_changes,
)
from meterflow.operators.readings import parse_valid_readings
from meterflow.operators.resample import compute_daily_totals, resample_daily_sum
from meterflow.operators.weather import (
    STATION_DAY,
    normalize_weather,
    get_weather_upserts,
)
from meterflow.plans.ingest import ingest_weather_files
from meterflow.plans.inputs import Inputs
from meterflow.sources.store import Outputs
from meterflow.streaming.daily_table import DailyTable


def upsert_daily_energy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new and late-arriving readings from the feed into the stored daily kWh totals.

    The target table is ``merged_daily_energy``. The archive is read only on the first run, for the initial load.
    """
    inputs = Inputs(spark, data_dir)
    daily = DailyTable(
        Outputs(spark, out_dir), "merged_daily_energy", first_load=inputs.daily()
    )
    daily.merge(inputs.messages(), "message_id")
    return daily.table.read()


def upsert_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded files into the stored weather table, keeping the latest record per station and day.

    The target table is ``merged_weather``, which the first run initializes from the reports. The files are
    read by ``ingest_weather_files``.
    """
    outputs = Outputs(spark, out_dir)
    table = outputs.table("merged_weather", STATION_DAY, month_partition())
    reports_df = normalize_weather(Inputs(spark, data_dir).table("weather_daily"))
    table.initialize(
        reports_df.withColumns({"file_id": lit(None).cast("long"), "change": lit(KEPT)})
    )
    downloads_df = ingest_weather_files(spark, data_dir, str(outputs.root))
    table.upsert(
        get_weather_upserts(table.read_near(downloads_df), downloads_df),
        f"merge-{len(table.labels()) + 1}",
    )
    return table.read()


def refresh_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_before: str = "2024-10-01",
) -> DataFrame:
    """Incrementally refresh the training table, recomputing only rows affected by new or late-arriving readings.

    The first run initializes ``refreshed_daily_energy`` and ``refreshed_training_table`` from the rows
    received before ``first_load_before``. Rows received from then on are loaded incrementally.
    """
    raw_df = Inputs(spark, data_dir).table("meter_readings")
    outputs = Outputs(spark, out_dir)
    in_first_load = col("received_at") < timestamp_ntz_literal(first_load_before)
    first_load_df = resample_daily_sum(
        compute_daily_totals(parse_valid_readings(raw_df.filter(in_first_load)))
    )
    daily = DailyTable(outputs, "refreshed_daily_energy", first_load_df)
    table = outputs.table("refreshed_training_table", METER_DAY, month_partition())
    table.initialize(
        training_table(daily.table.read()).withColumn("is_new", lit(False))
    )

    daily.merge(parse_valid_readings(raw_df.filter(~in_first_load)), "reading_id")
    for label in daily.table.labels(missing_from=table):
        affected_df = days_in_reach(daily.table.read_label(label))
        months_df = partition_days(affected_df)
        table.upsert(
            training_changes(
                table.read_near(months_df),
                daily.table.read_near(months_df),
                affected_df,
            ),
            label,
        )
    return table.read()
