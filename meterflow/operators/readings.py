"""Parse raw archive rows and feed messages into a typed minute-level series."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, trunc, when

from meterflow.functions.dates import timestamp_ntz_literal, month_bounds, month_label
from meterflow.functions.parsing import (
    coerce_numeric,
    finite_or_null,
    parse_timestamp,
    with_pushdown_barrier,
)

READING_COLUMNS = ["reading_id", "meter_id", "ts", "power_kw"]
RAW_TEXT_COLUMNS = ["reading_date", "reading_time", "global_active_power"]
STATUSES = ["ok", "no_meter", "bad_time", "bad_power"]
SERIES_ORDER = ["ts", "reading_id"]
MONTH_PARTITION = "year_month"
# Beyond this many months, matching on the date string costs more than parsing it.
_MAX_MONTH_PREDICATES = 24


def parse_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``ts``, ``power_kw`` and a ``status`` that is either ``ok`` or the row's first validation failure.

    With ``strict``, an invalid date or time fails the query.
    """
    parsed_cols = with_pushdown_barrier(
        ts=parse_timestamp(col("reading_date"), col("reading_time"), strict),
        power_kw=coerce_numeric(col("global_active_power")),
    )
    status = (
        when(col("meter_id").isNull(), "no_meter")
        .when(col("ts").isNull(), "bad_time")
        .when(col("power_kw").isNull(), "bad_power")
        .otherwise("ok")
    )
    return raw.select("*", parsed_cols).withColumn("status", status)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any ``subset`` column (all columns by default).

    Unlike ``dropna``, this uses one predicate per column, so each can be pushed down to the scan.
    """
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in subset or df.columns)
    )


def parse_valid_readings(raw: DataFrame) -> DataFrame:
    """Return parsed readings with a meter ID, a valid timestamp and a finite power value. Duplicates are kept."""
    return drop_incomplete(parse_readings(raw), ["meter_id", "ts", "power_kw"]).select(
        READING_COLUMNS
    )


def classify_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return each row's parsed values and ``status``, keeping the raw text only for invalid rows."""
    raw_text = (
        when(col("status") != "ok", col(name)).alias(name) for name in RAW_TEXT_COLUMNS
    )
    return parse_readings(raw, strict).select(*READING_COLUMNS, "status", *raw_text)


def split_by_status(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``classify_readings`` output into valid readings and rejected rows."""
    is_valid = col("status") == "ok"
    return classified.filter(is_valid).select(READING_COLUMNS), classified.filter(
        ~is_valid
    )


def parse_power_values(raw: DataFrame) -> DataFrame:
    """Return ``reading_id`` and ``power_kw`` for rows with a finite power value, regardless of meter or timestamp."""
    parsed = raw.select(
        "reading_id",
        with_pushdown_barrier(power_kw=coerce_numeric(col("global_active_power"))),
    )
    return drop_incomplete(parsed, ["power_kw"])


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return feed rows with a meter ID, a timestamp and a finite power value. Duplicate deliveries are kept."""
    return drop_incomplete(feed, ["meter_id", "ts"]).filter(
        finite_or_null(col("power_kw")).isNotNull()
    )


def deduplicate_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the valid messages, deduplicated by ``message_id``."""
    return filter_valid_messages(feed).dropDuplicates(["message_id"])


def repartition_by_month(readings: DataFrame) -> DataFrame:
    """Add ``MONTH_PARTITION`` and rebalance on it in preparation for a partitioned write."""
    return readings.withColumn(MONTH_PARTITION, month_label(col("ts"))).hint(
        "rebalance", MONTH_PARTITION
    )


def filter_time_range(
    df: DataFrame, start: str | datetime, end: str | datetime, time_col: str = "ts"
) -> DataFrame:
    """Return rows from ``start`` to ``end`` inclusive, pruning month partitions if present."""
    if MONTH_PARTITION in df.columns:
        df = df.filter(
            col(MONTH_PARTITION).between(
                month_label(timestamp_ntz_literal(start)),
                month_label(timestamp_ntz_literal(end)),
            )
        )
    return df.filter(
        col(time_col).between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def prefilter_raw_by_date(
    raw: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Apply a cheap date string filter to avoid parsing most archive rows outside ``start`` to ``end``."""
    first_month, last_month = (
        12 * dt.year + dt.month - 1
        for dt in map(datetime.fromisoformat, (str(start), str(end)))
    )
    if last_month - first_month >= _MAX_MONTH_PREDICATES:
        return raw
    months = (
        f"{month_index % 12 + 1}/{month_index // 12:04d}"
        for month_index in range(first_month, last_month + 1)
    )
    return raw.filter(
        reduce(
            or_, (col("reading_date").contains(month) for month in months), lit(False)
        )
    )


def filter_days(df: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return rows on the given ``yyyy-MM-dd`` days, pruning month partitions if present."""
    if MONTH_PARTITION in df.columns:
        df = df.filter(
            col(MONTH_PARTITION).isin({day[: len("yyyy-MM")] for day in days})
        )
    return df.filter(
        col("ts").cast("date").isin([lit(day).cast("date") for day in days])
    )


def slice_month(df: DataFrame, month: str, time_col: str = "ts") -> DataFrame:
    """Return rows in the given ``yyyy-MM`` month."""
    return filter_time_range(df, *month_bounds(month), time_col)


def default_month(readings: DataFrame) -> str | None:
    """Return the second-to-last month with readings (usually the latest complete one), or the only month."""
    months = readings.select(
        trunc(col("ts").cast("date"), "month").alias("start")
    ).distinct()
    latest = months.orderBy(desc("start")).select(month_label(col("start"))).take(2)
    return latest[-1][0] if latest else None
