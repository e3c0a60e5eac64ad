"""Readers for unquoted delimited files with per-file headers.

Spark's CSV reader applies one file's header to all files by position and does not expose line
numbers. Files are therefore read as *lines*: one row per line with the file's metadata columns,
``line_no`` (the header is line 1), ``header`` and ``fields`` as arrays, and the raw ``line``.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    xxhash64,
)

from meterflow.errors import MissingInputError
from meterflow.operators.ordering import CHUNK, ROW, number_rows
from meterflow.sources.folders import Location
from meterflow.sources.scratch import materialize


def explode_file_lines(files_df: DataFrame, separator: str) -> DataFrame:
    """Explode each file's ``content`` into one row per line. An empty file yields one row with null line columns."""
    text = nullif(regexp_replace("content", "^\ufeff", ""), lit(""))
    metadata_columns = [name for name in files_df.columns if name != "content"]
    df = files_df.withColumn("lines", split(text, "\r?\n")).withColumn(
        "header", _split(get("lines", 0), separator)
    )
    lines_df = df.select(
        *metadata_columns, "header", posexplode_outer("lines").alias("position", "line")
    )
    return _number_lines(lines_df, separator)


def read_lines(
    spark: SparkSession,
    path: str,
    separator: str,
    id_col: str,
    id_value: int | None = None,
) -> DataFrame:
    """Read the lines of a file, or of all files in a folder. Large files are split across tasks.

    The ``id_col`` column is set to ``id_value`` if given, or inferred from partition folders such as ``meter_id=7``.
    ``file_name`` is the full path and ``file_id`` is its hash. An empty file yields one row with null line columns.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"There is no file or folder at {path}.")
    text_df = spark.read.text(path, lineSep="\n")
    id_expr = (
        col(id_col) if id_value is None and id_col in text_df.columns else lit(id_value)
    )
    chunked_df = materialize(
        text_df.select(
            _normalize_file_uri(col("_metadata.file_path")),
            id_expr.cast("long").alias(id_col),
            regexp_replace("value", r"\r\z", "").alias("line"),
            col("_metadata.file_block_start").alias(CHUNK),
            monotonically_increasing_id().alias(ROW),
        )
    )
    first_chunks_df = chunked_df.filter(col(CHUNK) == 0)
    headers_df = first_chunks_df.groupBy("file_name").agg(
        _split(min_by("line", ROW), separator).alias("header")
    )
    lines_df = number_rows(chunked_df, ["file_name"], headers_df).drop(
        CHUNK, ROW, "series_rows"
    )
    empty_files_df = _list_input_files(text_df, id_col, id_value).join(
        headers_df, "file_name", "left_anti"
    )
    all_lines_df = lines_df.unionByName(empty_files_df, allowMissingColumns=True)
    return _number_lines(
        all_lines_df.withColumn("file_id", xxhash64("file_name")), separator
    )


def _list_input_files(
    text_df: DataFrame, id_col: str, id_value: int | None
) -> DataFrame:
    """Return ``file_name`` and ``id_col`` for every input file of the scan, including empty files."""
    paths_df = text_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    id_from_path = regexp_extract("path", rf".*/{id_col}=([^/]*)/", 1).try_cast("long")
    id_expr = (
        id_from_path
        if id_value is None and id_col in text_df.columns
        else lit(id_value).cast("long")
    )
    return paths_df.select(_normalize_file_uri(col("path")), id_expr.alias(id_col))


def _normalize_file_uri(uri: Column) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since listings and scans format URIs without a host differently."""
    return regexp_replace(uri, r"^(\w+):///", "$1:/").alias("file_name")


def _split(line: Column, separator: str) -> Column:
    return split(line, re.escape(separator))


def _number_lines(lines_df: DataFrame, separator: str) -> DataFrame:
    columns = {
        "line_no": (col("position") + 1).cast("int"),
        "fields": _split(col("line"), separator),
    }
    return lines_df.withColumns(columns).drop("position")


def field(name: str) -> Column:
    """Return the raw value of the first column called ``name``, or null if the header or line lacks it."""
    return get("fields", array_position("header", name).cast("int") - 1)


def has_columns(*names: str) -> Column:
    """Return whether the file's header contains all the given columns."""
    condition = col("header").isNotNull()
    for name in names:
        condition &= array_contains("header", name)
    return condition


def is_empty_file() -> Column:
    return col("header").isNull()


def is_first_row() -> Column:
    """Return whether this is a file's first row. Matches exactly one row per file, including empty files."""
    return coalesce("line_no", lit(1)) == 1


def is_data_line() -> Column:
    """Return whether the line follows the header and is not blank."""
    return ~is_first_row() & (trim("line") != "")
