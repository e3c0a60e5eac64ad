"""The input tables. Each is a Parquet file or folder, or a ``StoredTable``, at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterflow.errors import MissingInputError
from meterflow.sources.folders import Location
from meterflow.sources.store import COMMIT_MARKER, StoredTable

# Columns required by the jobs. Tables may have additional columns.
SCHEMAS = {
    "meter_readings": {
        "reading_id": "bigint",
        "meter_id": "bigint",
        "reading_date": "string",
        "reading_time": "string",
        "global_active_power": "string",
        "received_at": "timestamp_ntz",
    },
    "meter_feed": {
        "message_id": "bigint",
        "meter_id": "bigint",
        "ts": "timestamp_ntz",
        "power_kw": "double",
        "received_at": "timestamp_ntz",
    },
    "meter_files": {
        "file_id": "bigint",
        "meter_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    "meters": {"meter_id": "bigint", "station_id": "bigint"},
    "weather_daily": {
        "report_id": "bigint",
        "station_id": "bigint",
        "report_date": "string",
        "temp_mean_c": "double",
        "temp_min_c": "double",
        "temp_max_c": "double",
        "precipitation_mm": "double",
        "windspeed_10m_max_kmh": "double",
    },
    "weather_files": {
        "file_id": "bigint",
        "station_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    # The required feature columns depend on the model that scores the requests.
    "forecast_requests": {"request_id": "bigint"},
}
SCHEMAS["recent_readings"] = SCHEMAS["meter_readings"]


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Open an input table as a ``StoredTable`` that jobs can append to."""
    return StoredTable(spark, str(table_location(spark, data_dir, name)))


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``MissingInputError`` if any of the tables do not exist, listing all that are missing."""
    missing = [
        name for name in names if not table_location(spark, data_dir, name).exists()
    ]
    if missing:
        raise MissingInputError(
            f"Input tables not found in {data_dir}: {', '.join(missing)}"
        )


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``MissingInputError`` if ``df`` lacks any of ``columns``, listing all that are missing."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing_columns]
    if missing:
        raise MissingInputError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate that it has the required columns."""
    require_tables(spark, data_dir, name)
    table = stored_table(spark, data_dir, name)
    df = table.read() if table.exists() else spark.read.parquet(str(table.location))
    require_columns(df, SCHEMAS[name], f"Table {name}")
    return df


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of an input table's files without opening them."""
    require_tables(spark, data_dir, name)
    location = table_location(spark, data_dir, name)
    folders = [
        location / version
        for version in location.folders("version=*", holding=COMMIT_MARKER)
    ] or [location]
    return spark.read.load(
        list(map(str, folders)), "binaryFile", recursiveFileLookup=True
    ).drop("content")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with the declared schema, oldest files first."""
    require_tables(spark, data_dir, name)
    if stored_table(spark, data_dir, name).exists():
        raise MissingInputError(
            f"A stream needs {name} as plain Parquet files, not as a versioned table."
        )
    reader = spark.readStream.schema(
        ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob. Using the name as a glob also matches a single file.
    return reader.parquet(str(table_location(spark, data_dir, f"{{{name}}}")))
