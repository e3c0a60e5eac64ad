"""DuckDB reference queries for the diagnostics jobs."""

from meterflow.plans.inputs_sql import READINGS
from meterflow.plans.series_sql import DAILY_MEANS

SHAPE_MOMENTS = f"""
SELECT meter_id, count(*) AS readings, favg(power_kw) AS mean_kw,
       if(min(power_kw) < max(power_kw), favg(d ** 3) / favg(d ** 2) ** 1.5, NULL) AS skewness,
       if(min(power_kw) < max(power_kw), favg(d ** 4) / favg(d ** 2) ** 2 - 3, NULL) AS kurtosis
FROM (SELECT *, power_kw - favg(power_kw) OVER (PARTITION BY meter_id) AS d FROM ({READINGS}))
GROUP BY meter_id
"""

NORMALITY_TEST = f"""
SELECT meter_id, readings, z_skew, z_kurtosis, k2, p_value, p_value > 0.05 AS gaussian
FROM (
    SELECT *, if(readings >= 8, readings::DOUBLE, NULL) AS n,
        skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
        3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta,
        sqrt(2 * (beta - 1)) - 1 AS w2,
        asinh(y * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS z_skew,
        (kurtosis + 3 - 3 * (n - 1) / (n + 1))
            / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))) AS x,
        6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS r,
        6 + 8 / r * (2 / r + sqrt(1 + 4 / r ** 2)) AS a,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z_kurtosis,
        z_skew ** 2 + z_kurtosis ** 2 AS k2, exp(-k2 / 2) AS p_value
    FROM ({SHAPE_MOMENTS})
)
"""

ROLLING_MEAN_STD = f"""
SELECT *, if(count(*) OVER w = 30, avg(mean_kw) OVER w, NULL) AS rolling_mean,
       if(count(*) OVER w = 30, stddev_samp(mean_kw) OVER w, NULL) AS rolling_std
FROM ({DAILY_MEANS}) WINDOW w AS (PARTITION BY meter_id ORDER BY day ROWS 29 PRECEDING)
"""
