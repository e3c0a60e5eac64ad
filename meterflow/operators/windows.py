"""Lags, rolling statistics, labels and gap filling for time series with at most one row per day."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    expr,
    lead,
    row_number,
    try_divide,
    unix_date,
    when,
)


@dataclass(frozen=True)
class DailySeries:
    """Window expressions for daily series partitioned by ``key`` (one or more columns).

    All windows share the same partitioning, so together they need only one shuffle.
    Offsets are in rows, except in the ``calendar_*`` methods, where they are in days.
    """

    key: str | list[str] = "meter_id"
    day: str = "day"

    @property
    def _oldest_first(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(self.day)

    def _days_between(self, start: int, end: int) -> WindowSpec:
        return (
            Window.partitionBy(self.key)
            .orderBy(unix_date(self.day))
            .rangeBetween(start, end)
        )

    def lag(self, column: str, offset: int) -> Column:
        """Return the value of ``column`` from ``offset`` rows earlier."""
        return F.lag(column, offset).over(self._oldest_first)

    def calendar_lag(self, column: str, days: int) -> Column:
        """Return the value of ``column`` exactly ``days`` days earlier, or null if that day has no row."""
        return F.max(column).over(self._days_between(-days, -days))

    def rolling_partial(self, agg_expr: Column, num_rows: int) -> Column:
        """Aggregate over the last ``num_rows`` rows, including the current row. Partial windows are allowed."""
        return agg_expr.over(self._oldest_first.rowsBetween(1 - num_rows, 0))

    def rolling_full(self, agg_expr: Column, num_rows: int) -> Column:
        """Like ``rolling_partial``, but return null until the window contains ``num_rows`` rows."""
        return when(
            row_number().over(self._oldest_first) >= num_rows,
            self.rolling_partial(agg_expr, num_rows),
        )

    def calendar_rolling(self, agg_expr: Column, days: int) -> Column:
        """Aggregate over the last ``days`` calendar days, including the current day."""
        return agg_expr.over(self._days_between(1 - days, 0))

    def forward_sum(self, column: str, num_rows: int) -> Column:
        """Sum ``column`` over the next ``num_rows`` rows, excluding the current row; null if fewer follow."""
        has_full_window = lead(self.day, num_rows).over(self._oldest_first).isNotNull()
        return when(
            has_full_window,
            F.sum(column).over(self._oldest_first.rowsBetween(1, num_rows)),
        )

    def last_day(self) -> Column:
        """Return the latest day in the series."""
        unbounded_window = self._oldest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.max(self.day).over(unbounded_window)

    def backfill(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each null in ``columns`` with the column's next non-null value, if there is one."""
        return df.withColumns(
            {
                name: coalesce(name, self._nearest_known("lead", f"`{name}`"))
                for name in columns
            }
        )

    def interpolate(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Linearly interpolate nulls by elapsed days. Trailing nulls are forward-filled; leading nulls remain."""
        return df.withColumns({name: self._interpolated(name) for name in columns})

    def _interpolated(self, column: str) -> Column:
        value_sql = f"`{column}`"
        day_sql = f"nvl2(`{column}`, `{self.day}`, NULL)"
        prev_value = self._nearest_known("lag", value_sql)
        next_value = self._nearest_known("lead", value_sql)
        prev_day = self._nearest_known("lag", day_sql)
        next_day = self._nearest_known("lead", day_sql)
        delta = try_divide(
            (next_value - prev_value) * datediff(self.day, prev_day),
            datediff(next_day, prev_day),
        )
        return coalesce(column, prev_value + delta, prev_value)

    def _nearest_known(self, window_function: str, expression: str) -> Column:
        # IGNORE NULLS for lag/lead is only available in SQL. It needs a single pass, whereas an
        # unbounded-following frame would be rescanned for every row.
        return expr(f"{window_function}({expression}) IGNORE NULLS").over(
            self._oldest_first
        )


BY_METER = DailySeries("meter_id")
BY_STATION = DailySeries("station_id")
