"""Parsing and validation of meter export files, which contain one reading per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    localtimestamp,
    size,
    when,
)

from meterflow.errors import BadDataError
from meterflow.functions.parsing import (
    coerce_numeric,
    parse_timestamp,
    with_pushdown_barrier,
)
from meterflow.operators.ordering import add_series_positions
from meterflow.operators.readings import drop_incomplete
from meterflow.sources import delimited
from meterflow.sources.delimited import (
    field,
    has_columns,
    is_data_line,
    is_empty_file,
    is_first_row,
)

# Export format: the field separator and the three required column names.
SEPARATOR = ";"
DATE, TIME, POWER = REQUIRED_HEADERS = "Date", "Time", "Global_active_power"


def uploaded_lines(files_df: DataFrame) -> DataFrame:
    """Explode a table of uploads (file_id, meter_id, file_name, content) into one row per line."""
    return delimited.explode_file_lines(files_df, SEPARATOR)


def folder_lines(
    spark: SparkSession,
    path: str,
    meter_id: int | None = None,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read the lines of the exports at ``path``, either for one meter or partitioned by ``meter_id=N``."""
    return delimited.read_lines(spark, path, separator, "meter_id", meter_id)


def read_meter_csv(
    spark: SparkSession,
    path: str,
    meter_id: int | None = None,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read the valid readings from the exports at ``path``."""
    return readings(folder_lines(spark, path, meter_id, separator))


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with a ``missing_headers`` array and a ``refused`` flag.

    The flag is set if a required header or the meter ID is missing.
    """
    missing = array_compact(
        array(*(when(~has_columns(name), name) for name in REQUIRED_HEADERS))
    )
    df = lines_df.filter(is_first_row()).select(
        "file_id", "file_name", "meter_id", missing.alias("missing_headers")
    )
    return df.withColumn(
        "refused", col("meter_id").isNull() | (size("missing_headers") > 0)
    )


def fail_on_missing_header(header_checks_df: DataFrame) -> None:
    """Raise ``BadDataError`` for the first file that ``check_headers`` reports as missing a required header."""
    if (
        row := header_checks_df.filter(size("missing_headers") > 0)
        .orderBy("file_id")
        .first()
    ):
        raise BadDataError(
            f"{row.file_name} (file {row.file_id}) lacks the headers: {', '.join(row.missing_headers)}"
        )


def to_archive_rows(lines_df: DataFrame, first_id: int = 0) -> DataFrame:
    """Map unparsed data lines to the ``meter_readings`` schema, assigning sequential IDs in file order."""
    received_at = (
        col("received_at") if "received_at" in lines_df.columns else localtimestamp()
    )
    raw_df = lines_df.filter(is_data_line()).select(
        "file_id",
        "line_no",
        "meter_id",
        field(DATE).alias("reading_date"),
        field(TIME).alias("reading_time"),
        field(POWER).alias("global_active_power"),
        received_at.alias("received_at"),
    )
    numbered_df = add_series_positions(raw_df, [], ["file_id", "line_no"])
    return numbered_df.select(
        (col("position") + first_id).alias("reading_id"), *raw_df.columns[2:]
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        "*",
        with_pushdown_barrier(
            ts=parse_timestamp(field(DATE), field(TIME)),
            power_kw=coerce_numeric(field(POWER)),
        ),
    )


def readings(lines_df: DataFrame) -> DataFrame:
    """Return one typed row per line with a meter ID, a valid timestamp and finite power. Duplicates are kept."""
    return drop_incomplete(
        _parse_lines(lines_df).select(
            "file_id", "line_no", "meter_id", "ts", "power_kw"
        )
    )


def get_rejected_rows(lines_df: DataFrame) -> DataFrame:
    """Return the records that ``readings`` drops, each with a ``reason``.

    The result has one row per unusable file and one per invalid line in the remaining files.
    """
    file_reason = (
        when(is_empty_file(), "empty")
        .when(~has_columns(*REQUIRED_HEADERS), "missing_column")
        .when(col("meter_id").isNull(), "no_meter")
    )
    line_reason = when(col("ts").isNull(), "bad_time").when(
        col("power_kw").isNull(), "bad_power"
    )
    reason = when(is_first_row(), file_reason).when(
        is_data_line() & file_reason.isNull(), line_reason
    )
    df = _parse_lines(lines_df).select(
        "file_id", "file_name", "meter_id", "line_no", "line", reason.alias("reason")
    )
    return drop_incomplete(df, ["reason"])


def validate(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its column and line counts, invalid value counts and a ``status``.

    An invalid timestamp fails the file, as it would under strict parsing. An invalid power value alone does not.
    """
    has_invalid_ts = is_data_line() & col("ts").isNull()
    checks = {
        "header_columns": coalesce(array_size("header"), lit(0)),
        "usable": has_columns(*REQUIRED_HEADERS),
    }
    is_usable = col("usable")
    file_stats_df = (
        _parse_lines(lines_df.withColumns(checks))
        .groupBy("file_id", "file_name", *checks)
        .agg(
            count_if(is_data_line()).alias("data_lines"),
            when(is_usable, count_if(has_invalid_ts)).alias("bad_times"),
            when(is_usable, F.min(when(has_invalid_ts, col("line_no")))).alias(
                "first_bad_line"
            ),
            when(is_usable, count_if(is_data_line() & col("power_kw").isNull())).alias(
                "bad_powers"
            ),
        )
    )
    status = (
        when(col("header_columns") == 0, "empty")
        .when(~is_usable, "missing_column")
        .when(col("bad_times") > 0, "bad_time")
        .otherwise("ok")
    )
    return file_stats_df.withColumn("status", status).drop("usable")


def fail_on_invalid_timestamp(validation_df: DataFrame) -> None:
    """Raise ``BadDataError`` with the file and line of the first invalid timestamp reported by ``validate``."""
    row = validation_df.filter(col("status") == "bad_time").orderBy("file_id").first()
    if row:
        raise BadDataError(
            f"Bad timestamp in {row.file_name} (file {row.file_id}), line {row.first_bad_line}"
        )
