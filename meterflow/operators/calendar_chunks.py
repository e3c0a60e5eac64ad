"""Partitioning for date ranges that are too long for a single task.

One reading with an outlier year can add millions of empty days to a meter's date range, so daily data is processed in
calendar *chunks*. When a day's result depends on neighbouring days, the chunks overlap by that many days.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    sequence,
    unix_date,
)

CALENDAR_CHUNK = "_calendar_chunk"
CHUNK_DAYS = 4096


@dataclass(frozen=True)
class CalendarChunks:
    """Overlapping calendar chunks with ``back`` days of lookback and ``ahead`` days of lookahead."""

    back: int = 0
    ahead: int = 0

    def expand(self, ranges: DataFrame) -> DataFrame:
        """Explode each inclusive range from ``first_day`` to ``last_day`` into a row per ``day`` and containing chunk.

        Ranges are split at chunk boundaries and shuffled first, so no task generates a whole calendar.
        """
        first = unix_date("first_day")
        last = unix_date("last_day")
        chunk_start = col(CALENDAR_CHUNK) * CHUNK_DAYS
        # Set the partition count explicitly: AQE coalesces by byte size, which does not reflect the exploded size.
        num_partitions = int(
            ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunked = ranges.withColumn(
            CALENDAR_CHUNK, self._holding(first, last)
        ).repartition(num_partitions, "meter_id", CALENDAR_CHUNK)
        days = sequence(
            greatest(first, chunk_start - self.back),
            least(last, chunk_start + CHUNK_DAYS - 1 + self.ahead),
        )
        return chunked.withColumn("day", explode(days)).withColumn(
            "day", date_from_unix_date("day")
        )

    def spread(self, days: DataFrame) -> DataFrame:
        """Replicate each row to every chunk containing its ``day``. No-op if already chunked, e.g. by ``expand``."""
        if CALENDAR_CHUNK in days.columns:
            return days
        return days.withColumn(
            CALENDAR_CHUNK, self._holding(unix_date("day"), unix_date("day"))
        )

    def _holding(self, first: Column, last: Column) -> Column:
        return explode(
            sequence(_chunk_id(first - self.ahead), _chunk_id(last + self.back))
        )


def drop_chunk_overlap(chunked: DataFrame) -> DataFrame:
    """Drop the rows duplicated by chunk overlap, so each day appears once."""
    return chunked.filter(col(CALENDAR_CHUNK) == _chunk_id(unix_date("day"))).drop(
        CALENDAR_CHUNK
    )


def explode_date_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each inclusive range from ``first_day`` to ``last_day`` into ``meter_id, day`` rows."""
    return CalendarChunks().expand(ranges).select("meter_id", "day")


def filter_to_date_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep rows with ``day`` between their meter's ``first_day`` and ``last_day``, without building a date spine."""
    first = unix_date("first_day")
    last = unix_date("last_day")
    day = unix_date("day")
    chunk_ids = explode(sequence(_chunk_id(first), _chunk_id(last)))
    chunked = ranges.select(
        col("meter_id").alias("_span_meter"),
        chunk_ids.alias("_span_chunk"),
        "first_day",
        "last_day",
    )
    keys_match = (col("meter_id") == col("_span_meter")) & (
        _chunk_id(day) == col("_span_chunk")
    )
    return days.join(chunked, keys_match & day.between(first, last), "left_semi")


def _chunk_id(epoch_day: Column) -> Column:
    return floor(epoch_day / CHUNK_DAYS).cast("int")
