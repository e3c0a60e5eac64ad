"""Persisted, gap-filled daily kWh table, updated incrementally with new and late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterflow.functions.changes import KEPT
from meterflow.operators.increments import METER_DAY, daily_changes, month_partition
from meterflow.operators.resample import (
    compute_daily_totals,
    get_date_ranges,
    explode_range_endpoints,
)
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.store import Outputs, create_empty_df

_DAILY_SCHEMA = "meter_id bigint, day date, readings bigint, energy_kwh double"


class DailyTable:
    """Daily kWh table ``name`` in ``outputs``, initialized from ``first_load`` if it does not exist.

    An incremental merge reads only the affected month partitions. Three small auxiliary tables enable this and make
    merges idempotent: ``<name>_spans`` stores each meter's first and last day, ``<name>_increments`` the daily totals
    of every merge, and ``<name>_ids`` the ids already processed.
    """

    def __init__(
        self, outputs: Outputs, name: str, first_load: DataFrame | None = None
    ):
        self.table = outputs.table(name, METER_DAY, month_partition())
        self.spans = outputs.table(f"{name}_spans", ["meter_id"])
        self._increments = outputs.table(f"{name}_increments")
        self._ids = outputs.table(f"{name}_ids")
        if not self.spans.exists():
            daily_df = (
                create_empty_df(outputs.spark, _DAILY_SCHEMA)
                if first_load is None
                else first_load
            )
            self.spans.replace(
                get_date_ranges(
                    self.table.initialize(daily_df.withColumn("change", lit(KEPT)))
                )
            )

    @scratch_scope()
    def merge(self, readings_df: DataFrame, id_column: str) -> None:
        """Merge readings whose ids have not been processed yet. ``id_column`` must be unique within ``readings_df``.

        A merge is committed once its ids are recorded. If it is interrupted after that, the next merge
        completes it from the staged daily totals.
        """
        new_df = materialize(
            readings_df.select(id_column, "meter_id", "ts", "power_kw")
        )
        if self._ids.exists():
            # Ids increase over time, so this range filter skips most previously merged ids.
            seen_df = self._ids.read().filter(
                col(id_column).between(
                    *new_df.agg(F.min(id_column), F.max(id_column)).first()
                )
            )
            new_df = materialize(new_df.join(seen_df, id_column, "left_anti"))
        if not new_df.isEmpty():
            label = f"merge-{len(self._increments.labels()) + 1}"
            self._increments.append(compute_daily_totals(new_df), label)
            self._ids.append(new_df.select(id_column), label)
        for label in self._ids.labels(missing_from=self.spans):
            self._count_in(self._increments.read_label(label), label)

    def _count_in(self, totals_df: DataFrame, label: str) -> None:
        old_spans_df = self.spans.read().join(
            totals_df.select("meter_id").distinct(), "meter_id", "left_semi"
        )
        self.table.upsert(
            daily_changes(self.table.read_near(totals_df), old_spans_df, totals_df),
            label,
        )
        self.spans.upsert(
            get_date_ranges(
                explode_range_endpoints(old_spans_df).union(totals_df.select(METER_DAY))
            ),
            label,
        )
