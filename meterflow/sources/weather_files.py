"""Parsing and validation of downloaded weather files, in which each line covers one station and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from meterflow.functions.parsing import coerce_numeric, parse_day
from meterflow.operators.readings import drop_incomplete
from meterflow.operators.weather import MEASURE_NAMES, OPTIONAL_MEASURES, REPORT_COLUMNS
from meterflow.sources import delimited
from meterflow.sources.delimited import field, has_columns, is_data_line, is_empty_file

# Download format: the field separator and the name of the date column.
SEPARATOR = ","
DATE = "date"
REQUIRED_COLUMNS = [
    DATE,
    *(
        source
        for source, name in MEASURE_NAMES.items()
        if name not in OPTIONAL_MEASURES
    ),
]


def uploaded_lines(files_df: DataFrame) -> DataFrame:
    """Explode a table of downloads (file_id, station_id, file_name, content) into one row per line."""
    return delimited.explode_file_lines(files_df, SEPARATOR)


def folder_lines(
    spark: SparkSession, path: str, station_id: int | None = None
) -> DataFrame:
    """Read the lines of the files at ``path``, either for one station or partitioned by ``station_id=N``."""
    return delimited.read_lines(spark, path, SEPARATOR, "station_id", station_id)


def read_weather_csv(
    spark: SparkSession, path: str, station_id: int | None = None
) -> DataFrame:
    """Read daily weather records from the valid files at ``path``."""
    lines_df = folder_lines(spark, path, station_id)
    return parse_weather_rows(lines_df, get_rejected_files(lines_df))


def get_rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per invalid file, with a ``reason``. A single invalid date rejects the whole file."""
    file_reason = (
        when(is_empty_file(), "empty")
        .when(~has_columns(*REQUIRED_COLUMNS), "missing_column")
        .when(col("station_id").isNull(), "no_station")
    )
    invalid_line_no = when(
        is_data_line() & parse_day(field(DATE)).isNull(), col("line_no")
    )
    files_df = lines_df.groupBy(
        "file_id", "file_name", "station_id", file_reason.alias("reason")
    ).agg(F.min(invalid_line_no).alias("first_bad_line"))
    reason = coalesce("reason", when(col("first_bad_line").isNotNull(), "bad_date"))
    return drop_incomplete(files_df.withColumn("reason", reason), ["reason"])


def parse_weather_rows(lines_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Parse data lines into typed rows, excluding files in ``rejected_df``. Duplicate days are kept."""
    valid_df = lines_df.join(
        rejected_df.select("file_id"), "file_id", "left_anti"
    ).filter(is_data_line())
    measures = (
        _parse_measure(source).alias(name) for source, name in MEASURE_NAMES.items()
    )
    return valid_df.select(
        "file_id",
        "line_no",
        "station_id",
        parse_day(field(DATE)).alias("day"),
        *measures,
    )


def to_reports(weather_df: DataFrame) -> DataFrame:
    """Map one file's ``parse_weather_rows`` output to the ``weather_daily`` schema.

    The line number becomes ``report_id``, so later lines count as more recent reports.
    """
    return weather_df.select(
        col("line_no").cast("long").alias("report_id"),
        "station_id",
        col("day").cast("string").alias("report_date"),
        *(col(name).alias(source) for source, name in REPORT_COLUMNS.items()),
    )


def _parse_measure(source_col: str) -> Column:
    return when(has_columns(source_col), coerce_numeric(field(source_col))).otherwise(
        0.0
    )
