"""Power distribution statistics, each computed from a single mergeable aggregation per meter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    kurtosis,
    percentile_approx,
    skewness,
    when,
)

from meterflow.functions.normality import kurtosis_score, skewness_score

MIN_NORMALITY_SAMPLES = 8
QUANTILES = {"p01_kw": 0.01, "p50_kw": 0.5, "p99_kw": 0.99}


def compute_moments(readings: DataFrame) -> DataFrame:
    """Compute per-meter count, time range, mean, and population skewness and excess kurtosis (null if constant)."""
    has_variance = F.min("power_kw") < F.max("power_kw")
    return readings.groupBy("meter_id").agg(
        count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg("power_kw").alias("mean_kw"),
        when(has_variance, skewness("power_kw")).alias("skewness"),
        when(has_variance, kurtosis("power_kw")).alias("kurtosis"),
    )


def run_normality_test(moments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Run the D'Agostino-Pearson test on ``compute_moments`` output. ``gaussian`` means normality is not rejected."""
    n = when(col("readings") >= MIN_NORMALITY_SAMPLES, col("readings").cast("double"))
    return (
        moments.withColumn("_n", n)
        .withColumn("z_skew", skewness_score(col("skewness"), col("_n")))
        .withColumn("z_kurtosis", kurtosis_score(col("kurtosis"), col("_n")))
        .withColumn("k2", col("z_skew") ** 2 + col("z_kurtosis") ** 2)
        .withColumn("p_value", exp(-col("k2") / 2))
        .withColumn("gaussian", col("p_value") > alpha)
        .drop("_n")
    )


def compute_power_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute each meter's exact count, min and max, and approximate ``QUANTILES`` (rank error <= 1 / ``accuracy``)."""
    quantiles = percentile_approx("power_kw", list(QUANTILES.values()), accuracy)
    return readings.groupBy("meter_id").agg(
        count("*").alias("readings"),
        F.min("power_kw").alias("min_kw"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("power_kw").alias("max_kw"),
    )
