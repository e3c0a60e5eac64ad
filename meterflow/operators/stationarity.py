"""Stationarity checks for each meter's daily mean power: rolling statistics and the ADF unit-root test."""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    collect_list,
    size,
    sort_array,
    stddev_samp,
    struct,
)

from meterflow.operators.windows import BY_METER

# MacKinnon (1994), single series with a constant: polynomial coefficients mapping the test statistic to
# the normal quantile of the p-value, below and above the switch point, and the range where they are valid.
_P_VALUE_SMALL = (2.1659, 1.4412, 0.038269)
_P_VALUE_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST_STATISTIC = -18.83
_SWITCH_STATISTIC = -1.61
_HIGHEST_STATISTIC = 2.74

# MacKinnon (2010), single series with a constant: critical values as polynomials in 1 / observations.
_CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

_COLLINEARITY_TOLERANCE = 1e-9
_RESULT_TYPE = pa.struct(
    [("lags", pa.int32()), ("observations", pa.int64())]
    + [
        (name, pa.float64())
        for name in ("coefficient", "statistic", "p_value", *_CRITICAL_VALUES)
    ]
)
_RESULT_DDL = "lags int, observations bigint, " + ", ".join(
    f"{field.name} double" for field in list(_RESULT_TYPE)[2:]
)


def rolling_mean_std(daily_means: DataFrame, window_size: int = 30) -> DataFrame:
    """Add the rolling mean and sample standard deviation of ``mean_kw`` over full windows of ``window_size`` rows."""
    return daily_means.withColumns(
        {
            "rolling_mean": BY_METER.rolling_full(avg("mean_kw"), window_size),
            "rolling_std": BY_METER.rolling_full(stddev_samp("mean_kw"), window_size),
        }
    )


def run_adf_test(
    daily_means: DataFrame, lags: int | None = None, max_lags: int | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test, with a constant, per meter on ``compute_daily_means`` output.

    The regression includes ``lags`` lagged differences. By default the lag order is selected by AIC, up
    to ``max_lags`` or Schwert's rule. All results except ``days`` are null if the series is too short or
    constant, or if its regression is singular or a perfect fit.

    Spark aggregates each meter to one value per day; only the small least-squares problem runs in NumPy.
    """
    series = daily_means.groupBy("meter_id").agg(
        sort_array(collect_list(struct("day", "mean_kw")))["mean_kw"].alias("values")
    )

    def compute_adf_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_adf(values.values.to_numpy(), lags, max_lags)
                for values in batch
            ],
            _RESULT_TYPE,
        )

    result = arrow_udf(compute_adf_batch, _RESULT_DDL)("values")
    return series.select(
        "meter_id", size("values").cast("long").alias("days"), result.alias("result")
    ).select("meter_id", "days", "result.*")


def _compute_adf(values: np.ndarray, lags: int | None, max_lags: int | None) -> dict:
    max_feasible_lags = len(values) // 2 - 2
    if (
        max_feasible_lags < (lags or 0)
        or not _COLLINEARITY_TOLERANCE <= np.ptp(values) < math.inf
    ):
        return {}
    # The test is shift- and scale-invariant; normalizing lets a single tolerance apply to every fit.
    values = (values - np.median(values)) / np.ptp(values)
    if lags is None:
        schwert_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
        lags = _select_lags_by_aic(
            values,
            min(max_feasible_lags, schwert_lags if max_lags is None else max_lags),
        )
    if (
        lags is None
        or (r_factor := _compute_r_factor(_build_regression_matrix(values, lags)))
        is None
    ):
        return {}
    observations = len(values) - lags - 1
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    coefficient = level_row @ r_factor[:-1, -1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(observations - lags - 2)
    statistic = coefficient / (residual_std * np.linalg.norm(level_row))
    return {
        "lags": lags,
        "observations": observations,
        "coefficient": coefficient,
        "statistic": statistic,
        "p_value": _compute_p_value(statistic),
        **{
            name: polyval(1 / observations, poly_coeffs)
            for name, poly_coeffs in _CRITICAL_VALUES.items()
        },
    }


def _build_regression_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the matrix with columns: constant, lagged level, lagged differences (lag 1 first), current difference."""
    differences = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [
            np.ones(len(differences)),
            values[lags:-1],
            differences[:, 1:],
            differences[:, 0],
        ]
    )


def _compute_r_factor(matrix: np.ndarray) -> np.ndarray | None:
    """Return the R factor of the QR decomposition, or None if the columns are linearly dependent."""
    r_factor = np.linalg.qr(matrix, mode="r")
    return (
        r_factor if np.abs(np.diag(r_factor)).min() > _COLLINEARITY_TOLERANCE else None
    )


def _select_lags_by_aic(values: np.ndarray, max_lags: int) -> int | None:
    # The candidate models are nested, so one QR decomposition gives the residual sum of squares of each.
    matrix = _build_regression_matrix(values, max_lags)
    if (r_factor := _compute_r_factor(matrix)) is None:
        return None
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    return int(np.argmin(len(matrix) * np.log(rss) + 2 * np.arange(max_lags + 1)))


def _compute_p_value(statistic: float) -> float:
    if not _LOWEST_STATISTIC <= statistic <= _HIGHEST_STATISTIC:
        return float(statistic > 0)
    quantile = polyval(
        statistic, _P_VALUE_SMALL if statistic <= _SWITCH_STATISTIC else _P_VALUE_LARGE
    )
    return math.erfc(-quantile / math.sqrt(2)) / 2
