"""DuckDB SQL for the summaries of the prepared serving data and the monthly serving results."""

from meterflow.plans.anomalies_sql import MONTHLY_ANOMALY_RATES
from meterflow.plans.energy_scoring_sql import AVAILABLE_MONTHS, MONTH_BACKTEST
from meterflow.plans.inputs_sql import READINGS
from meterflow.plans.power_scoring_sql import predict_month
from meterflow.plans.weather_sql import JOIN_DAILY_WEATHER

PREPARE_SERVING_DATA = f"""
SELECT meter_id, readings, min_kw, max_kw, coalesce(days, 0) AS joined_days, coalesce(kwh, 0) AS joined_kwh,
       last_day, month AS default_month
FROM (
    SELECT meter_id, count(*) AS readings, min(power_kw) AS min_kw, max(power_kw) AS max_kw
    FROM ({READINGS}) GROUP BY meter_id
)
LEFT JOIN (
    SELECT meter_id, count(*) AS days, sum(energy_kwh) AS kwh, max(day) AS last_day
    FROM ({JOIN_DAILY_WEATHER}) GROUP BY meter_id
) USING (meter_id)
LEFT JOIN (SELECT * FROM ({AVAILABLE_MONTHS}) WHERE is_default) USING (meter_id)
"""

SERVE_PREPARED_MONTHS = f"""
SELECT meter_id, month, predicted_kwh, actual_kwh, error_kwh, coalesce(readings, 0) AS readings,
       coalesce(predictions, 0) AS predictions, mae_kw, rmse_kw, coalesce(anomalies, 0) AS alerts,
       last_anomaly_ts AS last_alert_ts
FROM (
    SELECT meter_id, strftime(ts, '%Y-%m') AS month, count(predicted_kw) AS predictions,
           avg(abs(error_kw)) AS mae_kw, sqrt(avg(error_kw ** 2)) AS rmse_kw
    FROM (({predict_month("DATE '2024-11-01'")}) UNION ALL ({predict_month("DATE '2024-12-01'")}))
    GROUP BY ALL
)
JOIN ({MONTHLY_ANOMALY_RATES}) USING (meter_id, month)
FULL JOIN (FROM ({MONTH_BACKTEST}) WHERE month IN ('2024-11', '2024-12')) USING (meter_id, month)
"""
