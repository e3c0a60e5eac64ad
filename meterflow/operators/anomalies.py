"""Thresholds, labels and reports for readings scored by an isolation forest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    percentile,
    struct,
    when,
)

from meterflow.functions.alerts import format_alert
from meterflow.functions.dates import month_label
from meterflow.operators.ordering import add_series_positions
from meterflow.operators.readings import READING_COLUMNS, SERIES_ORDER

NORMAL, ANOMALY = 1, -1
# Fraction of readings that a fitted threshold should flag.
CONTAMINATION = 0.01


def label_anomalies(df: DataFrame, is_anomaly: Column) -> DataFrame:
    """Add the ``anomaly`` label (1 for normal, -1 for anomalous) and the ``is_anomaly`` flag."""
    label = when(is_anomaly, ANOMALY).when(~is_anomaly, NORMAL)
    return df.withColumns({"anomaly": label, "is_anomaly": is_anomaly})


def filter_anomalies(labelled: DataFrame) -> DataFrame:
    """Return the rows labelled as anomalies."""
    return labelled.filter(col("is_anomaly"))


def count_readings_by_score(
    scored: DataFrame, group_cols: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Count ``readings`` per group and ``score``.

    A forest has no more distinct scores than leaves, so each group's row count is bounded by the model size.
    This keeps exact percentiles cheap for any number of readings.
    """
    return scored.groupBy(*group_cols, "score").agg(
        F.sum(lit(1) if weight is None else weight).alias("readings")
    )


def compute_score_thresholds(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Aggregate score counts to ``readings``, an interpolated percentile ``threshold`` and the ``flagged`` count."""
    totals = counts.groupBy(*group_cols).agg(
        coalesce(F.sum("readings"), lit(0)).alias("readings"),
        percentile("score", 1 - contamination, col("readings")).alias("threshold"),
        collect_list(struct("score", "readings")).alias("scores"),
    )
    return totals.withColumn("flagged", count_readings_above(col("threshold")))


def count_readings_above(limit: Column) -> Column:
    """Count the readings that score strictly above ``limit`` in a ``compute_score_thresholds`` row."""
    flagged_scores = F.filter("scores", lambda entry: entry["score"] > limit)
    return aggregate(
        flagged_scores, lit(0).cast("long"), lambda acc, entry: acc + entry["readings"]
    )


def compute_nearest_rank_thresholds(
    counts: DataFrame, group_cols: Sequence[str], contamination: float = CONTAMINATION
) -> DataFrame:
    """Compute thresholds like ``compute_score_thresholds``, but using the nearest-rank percentile."""
    running_window = Window.partitionBy(*group_cols).orderBy("score")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.select(
        *group_cols,
        "score",
        F.sum("readings").over(running_window).alias("rank"),
        F.sum("readings").over(full_window).alias("total"),
    )
    return (
        ranked.filter(col("rank") >= (1 - contamination) * col("total"))
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("readings"),
            F.min("score").alias("threshold"),
            (F.max("total") - F.min("rank")).alias("flagged"),
        )
    )


def build_alert_log(labelled: DataFrame) -> DataFrame:
    """Return each anomaly with its alert ``message`` and 1-based ``position`` per meter, newest first."""
    anomalies = filter_anomalies(labelled).select(READING_COLUMNS)
    return add_series_positions(
        anomalies, ["meter_id"], [desc(name) for name in SERIES_ORDER]
    ).select(
        "meter_id",
        (col("position") + 1).alias("position"),
        "reading_id",
        "ts",
        "power_kw",
        format_alert(col("ts"), col("power_kw")).alias("message"),
    )


def compute_monthly_anomaly_rates(labelled: DataFrame) -> DataFrame:
    """Compute the count, rate, peak power and latest timestamp of anomalies per meter and month."""
    is_anomaly = col("is_anomaly")
    return labelled.groupBy("meter_id", month_label(col("ts")).alias("month")).agg(
        count("*").alias("readings"),
        count_if(is_anomaly).alias("anomalies"),
        (count_if(is_anomaly) / count("*")).alias("share"),
        F.max(when(is_anomaly, col("power_kw"))).alias("peak_anomaly_kw"),
        F.max(when(is_anomaly, col("ts"))).alias("last_anomaly_ts"),
    )
