"""Jobs that parse uploaded files and raw archive rows into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from meterflow.errors import BadDataError
from meterflow.functions.measures import power_to_energy
from meterflow.operators.quality import profile_series
from meterflow.operators.readings import (
    READING_COLUMNS,
    STATUSES,
    parse_readings,
    classify_readings,
)
from meterflow.sources import meter_files, weather_files
from meterflow.sources.scratch import scratch_scope
from meterflow.sources.store import Outputs, StoredTable, open_partitions
from meterflow.sources.tables import read_table, stored_table, table_location


def clean_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the raw archive into a typed minute series with the energy of each reading.

    Writes ``readings``, partitioned by ``status``: valid rows go to ``ok``, and invalid rows are quarantined
    with their raw text under their rejection reason. With ``strict``, an invalid timestamp fails the job.
    """
    raw = read_table(spark, data_dir, "meter_readings")
    classified = classify_readings(raw, strict).withColumn(
        "energy_kwh", power_to_energy(col("power_kw"))
    )
    with open_partitions(spark, len(STATUSES)):
        stored = Outputs(spark, out_dir).write("readings", classified, ["status"])
    if (output_count := stored.count()) != (input_count := raw.count()):
        raise BadDataError(
            f"The archive has {input_count} rows, but {output_count} were kept or set aside."
        )
    return stored.filter(col("status") == "ok").select(*READING_COLUMNS, "energy_kwh")


@scratch_scope()
def ingest_meter_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse meter export files into a typed table of readings, using each file's own header.

    Reads from ``folder`` if given, otherwise from the ``meter_files`` table. Overwrites ``file_readings``
    and ``rejected_meter_lines``, which lists invalid files and lines with a rejection reason.
    """
    lines = _read_meter_lines(spark, data_dir, folder)
    outputs = Outputs(spark, out_dir)
    outputs.write("rejected_meter_lines", meter_files.get_rejected_rows(lines))
    return outputs.write("file_readings", meter_files.readings(lines))


def validate_meter_files(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate each meter export file's structure and check whether it would pass strict timestamp parsing.

    With ``strict``, an invalid timestamp fails the job with an error identifying the file and line.
    """
    validation_results = meter_files.validate(
        _read_meter_lines(spark, data_dir, folder)
    )
    if strict:
        meter_files.fail_on_invalid_timestamp(validation_results)
    return validation_results.select(
        "file_id",
        "status",
        "header_columns",
        "data_lines",
        "bad_times",
        "first_bad_line",
        "bad_powers",
    )


@scratch_scope()
def ingest_weather_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse daily weather files into a typed table of five measures, using each file's own header.

    Reads from ``folder`` if given, otherwise from the ``weather_files`` table. Overwrites ``file_weather``
    and ``rejected_weather_files``, which lists invalid files with a rejection reason.
    """
    if folder:
        lines = weather_files.folder_lines(spark, folder)
    else:
        lines = weather_files.uploaded_lines(
            read_table(spark, data_dir, "weather_files")
        )
    outputs = Outputs(spark, out_dir)
    rejected = outputs.write(
        "rejected_weather_files", weather_files.get_rejected_files(lines)
    )
    return outputs.write(
        "file_weather", weather_files.parse_weather_rows(lines, rejected)
    )


@scratch_scope()
def import_household(
    spark: SparkSession, data_dir: str, meter_file: str, weather_file: str | None = None
) -> DataFrame:
    """Create the input tables in a new ``data_dir`` from one meter's export and its weather file.

    The meter and station are both assigned ID 1. Returns the meter's profile. Nothing is written if a file is rejected.
    """
    meter_lines = meter_files.folder_lines(spark, meter_file, meter_id=1)
    meter_files.fail_on_missing_header(meter_files.check_headers(meter_lines))
    tables = {"meter_readings": meter_files.to_archive_rows(meter_lines)}
    if weather_file:
        lines = weather_files.folder_lines(spark, weather_file, station_id=1)
        rejected = weather_files.get_rejected_files(lines)
        if rejection := rejected.first():
            raise BadDataError(
                f"The weather file {rejection.file_name} was rejected: {rejection.reason}"
            )
        tables["weather_daily"] = weather_files.to_reports(
            weather_files.parse_weather_rows(lines, rejected)
        )
        tables["meters"] = spark.sql("SELECT 1L AS meter_id, 1L AS station_id")
    for name, df in tables.items():
        df.write.parquet(str(table_location(spark, data_dir, name)))
    return profile_series(
        parse_readings(read_table(spark, data_dir, "meter_readings"))
    ).drop("late_rows")


@scratch_scope()
def import_meter_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append meter export rows to the raw archive and return a per-meter summary of the archive.

    Reads from ``folder`` if given, otherwise from the ``meter_files`` table. The first run copies the archive in
    ``data_dir`` to the ``meter_readings`` table in ``out_dir``, which other jobs can then use as their data
    directory. Imports are idempotent: previously imported files are skipped. A file missing a meter ID or a required
    header is rejected in full and listed in ``export_checks``; with ``strict``, a missing header fails the job before
    anything is written.
    """
    lines = _read_meter_lines(spark, data_dir, folder)
    if strict:
        meter_files.fail_on_missing_header(meter_files.check_headers(lines))
    outputs = Outputs(spark, out_dir)
    archive = stored_table(spark, str(outputs.root), "meter_readings")
    if not archive.exists():
        raw = read_table(spark, data_dir, "meter_readings")
        archive.replace(raw, properties={"first_imported_id": _next_reading_id(raw)})
    checks = outputs.write("export_checks", meter_files.check_headers(lines))
    _import_once(
        lines,
        checks.filter(~col("refused")).select("file_id"),
        archive,
        outputs.table("export_imports"),
    )
    return _summarize_archive(archive, checks)


def _next_reading_id(archive: DataFrame) -> int:
    return archive.agg(coalesce(F.max("reading_id") + 1, lit(0))).first()[0]


def _import_once(
    lines: DataFrame, file_ids: DataFrame, archive: StoredTable, import_log: StoredTable
) -> None:
    """Append files idempotently. Files are logged first and count as imported once the archive has their label."""
    if import_log.exists():
        imported = import_log.read().filter(
            ~col("label").isin(import_log.labels(missing_from=archive))
        )
        file_ids = file_ids.join(imported, "file_id", "left_anti")
    if file_ids.isEmpty():
        return
    label = f"import-{len(import_log.labels()) + 1}"
    existing_rows = archive.read()
    import_log.append(file_ids.withColumn("label", lit(label)), label)
    rows = meter_files.to_archive_rows(
        lines.join(file_ids, "file_id", "left_semi"), _next_reading_id(existing_rows)
    )
    archive.append(
        existing_rows.limit(0).unionByName(rows, allowMissingColumns=True), label
    )


def _summarize_archive(archive: StoredTable, header_checks: DataFrame) -> DataFrame:
    missing_header_exprs = [
        when(bool_or(array_contains("missing_headers", name)), name)
        for name in meter_files.REQUIRED_HEADERS
    ]
    file_stats = header_checks.groupBy("meter_id").agg(
        count_if(~col("refused")).alias("imported_files"),
        count_if("refused").alias("refused_files"),
        concat_ws(",", *missing_header_exprs).alias("missing_headers"),
    )
    is_valid = col("status") == "ok"
    row_stats = (
        parse_readings(archive.read())
        .groupBy("meter_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(
                col("reading_id") >= archive.properties()["first_imported_id"]
            ).alias("added_rows"),
            count_if(is_valid).alias("valid_rows"),
            power_to_energy(F.sum(when(is_valid, col("power_kw")))).alias("energy_kwh"),
        )
    )
    return (
        file_stats.join(row_stats, "meter_id", "full")
        .dropna(subset="meter_id")
        .fillna(0)
        .fillna("")
    )


def _read_meter_lines(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    if folder:
        return meter_files.folder_lines(spark, folder)
    return meter_files.uploaded_lines(read_table(spark, data_dir, "meter_files"))
