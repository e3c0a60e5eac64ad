"""Jobs that test each meter's power for normality and stationarity."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import distribution, stationarity
from meterflow.operators.resample import compute_daily_means, compute_daily_totals
from meterflow.plans.inputs import Inputs
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.store import Outputs


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, skewness and excess kurtosis of each meter's power."""
    return distribution.compute_moments(Inputs(spark, data_dir).readings()).drop(
        "first_ts", "last_ts"
    )


def normality_test(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Test whether each meter's power is normally distributed."""
    results = distribution.run_normality_test(shape_moments(spark, data_dir), alpha)
    return results.select(
        "meter_id", "readings", "z_skew", "z_kurtosis", "k2", "p_value", "gaussian"
    )


def power_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each meter's power."""
    return distribution.compute_power_quantiles(Inputs(spark, data_dir).readings())


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling mean and standard deviation of each meter's daily mean power."""
    return stationarity.rolling_mean_std(_load_daily_means(spark, data_dir))


def adf_test(
    spark: SparkSession, data_dir: str, max_lags: int | None = None
) -> DataFrame:
    """Test each meter's daily mean power for a unit root, selecting the lag order by AIC."""
    return stationarity.run_adf_test(
        _load_daily_means(spark, data_dir), max_lags=max_lags
    ).drop("coefficient")


def adf_fixed_lag(spark: SparkSession, data_dir: str, lags: int = 7) -> DataFrame:
    """Run the ADF test with a fixed lag order so that results are comparable across meters."""
    results = stationarity.run_adf_test(_load_daily_means(spark, data_dir), lags=lags)
    return results.select(
        "meter_id", "days", "observations", "coefficient", "statistic"
    )


@scratch_scope()
def series_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each meter's power is normally distributed and whether its daily mean is stationary.

    Writes ``rolling_mean_std`` and the full ``diagnostics`` report, which also includes the ADF
    test's observation count and critical values.
    """
    readings = materialize(Inputs(spark, data_dir).readings().drop("reading_id"))
    outputs = Outputs(spark, out_dir)
    rolling = outputs.write(
        "rolling_mean_std",
        stationarity.rolling_mean_std(
            compute_daily_means(compute_daily_totals(readings))
        ),
    )
    normality_results = distribution.run_normality_test(
        distribution.compute_moments(readings)
    )
    adf_results = stationarity.run_adf_test(rolling).withColumnsRenamed(
        {"statistic": "adf_statistic", "p_value": "adf_p", "lags": "adf_lags"}
    )
    joined_results = normality_results.withColumnRenamed("p_value", "normal_p").join(
        adf_results, "meter_id"
    )
    report = outputs.write("diagnostics", joined_results)
    return report.select(
        "meter_id",
        "readings",
        "first_ts",
        "last_ts",
        "skewness",
        "kurtosis",
        "k2",
        "normal_p",
        "gaussian",
        "days",
        "adf_statistic",
        "adf_p",
        "adf_lags",
    )


def _load_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_daily_means(compute_daily_totals(Inputs(spark, data_dir).readings()))
