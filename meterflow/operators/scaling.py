"""Per-meter min-max scaling of power."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterflow.functions.measures import minmax_inverse, minmax_scale
from meterflow.operators.skew import salted_join

BOUNDS = ["min_kw", "max_kw"]


def fit_bounds(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``readings`` count and minimum and maximum power."""
    return readings.groupBy("meter_id").agg(
        count("*").alias("readings"),
        F.min("power_kw").alias("min_kw"),
        F.max("power_kw").alias("max_kw"),
    )


def scaled(power_kw: Column) -> Column:
    """Min-max scale power using the row's ``BOUNDS``."""
    return minmax_scale(power_kw, col("min_kw"), col("max_kw"))


def inverse_scale(value: Column) -> Column:
    """Convert a scaled value back to kW using the row's ``BOUNDS``."""
    return minmax_inverse(value, col("min_kw"), col("max_kw"))


def scale_power(
    df: DataFrame,
    bounds: DataFrame,
    row_id_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the meter's ``BOUNDS`` and the ``scaled`` power; all are null for a meter without bounds.

    ``key_counts`` is passed through to ``salted_join``.
    """
    with_bounds = salted_join(
        df,
        bounds.select("meter_id", *BOUNDS),
        ["meter_id"],
        row_id_col,
        "left",
        key_counts,
    )
    return with_bounds.withColumn("scaled", scaled(col("power_kw")))
