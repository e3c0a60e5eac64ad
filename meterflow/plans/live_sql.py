"""DuckDB SQL for the output of the streaming jobs after all input has been processed."""

from meterflow.operators.weather import MEASURES
from meterflow.plans.anomalies_sql import ALERT_MESSAGE, with_anomaly_scores
from meterflow.plans.energy_scoring_sql import latest_forecast
from meterflow.plans.features_sql import serving_features
from meterflow.plans.inputs_sql import (
    MESSAGES,
    PARSED_READINGS,
    READINGS_AND_MESSAGES,
    daily_energy,
)
from meterflow.plans.power_samples_sql import FEED_STARTS, select_warm_up_readings
from meterflow.plans.power_scoring_sql import predict_power, with_history
from meterflow.plans.upserts_sql import UPSERT_WEATHER
from meterflow.plans.weather_sql import interpolate_measures, with_weather

STREAM_INGEST_READINGS = f"""
SELECT reading_id, meter_id, ts, power_kw,
       CASE WHEN meter_id IS NULL THEN 'no_meter' WHEN ts IS NULL THEN 'bad_time'
            WHEN power_kw IS NULL THEN 'bad_power' ELSE 'ok' END AS status
FROM ({PARSED_READINGS})
"""

STREAM_DAILY_ENERGY = f"SELECT *, energy_kwh * 60 / nullif(readings, 0) AS mean_kw FROM ({daily_energy(MESSAGES)})"

STREAM_LATEST_FORECAST_30D = latest_forecast(
    serving_features(with_weather(daily_energy(READINGS_AND_MESSAGES)))
)

STREAM_WEATHER_INTO_FORECASTS = latest_forecast(
    serving_features(
        with_weather(
            daily_energy(READINGS_AND_MESSAGES), interpolate_measures(UPSERT_WEATHER)
        )
    ),
    *MEASURES,
)

STREAM_ANOMALY_ALERTS = f"""
SELECT message_id, meter_id, ts, power_kw, score, {ALERT_MESSAGE} AS message FROM ({with_anomaly_scores(MESSAGES)}) WHERE is_anomaly
"""

_LIVE_SERIES = with_history(
    f"FROM marked WHERE NOT late UNION ALL BY NAME {select_warm_up_readings(FEED_STARTS)}",
    "message_id NULLS FIRST, ts, reading_id",
)

STREAM_FORECAST = f"""
WITH marked AS (SELECT *, ts < max(ts) OVER (PARTITION BY meter_id ORDER BY message_id) AS late FROM ({MESSAGES}))
SELECT message_id, meter_id, ts, power_kw AS actual_kw, predicted_kw, power_kw - predicted_kw AS error_kw, late
FROM marked LEFT JOIN ({predict_power(_LIVE_SERIES, "message_id")}) USING (message_id)
"""

STREAM_FORECAST_ERRORS = f"""
SELECT meter_id, ts::DATE AS day, count(*) AS messages, count(*) FILTER (late) AS late, count(predicted_kw) AS scored,
       avg(error_kw) AS bias_kw, avg(abs(error_kw)) AS mae_kw, sqrt(avg(error_kw ** 2)) AS rmse_kw
FROM ({STREAM_FORECAST}) GROUP BY ALL
"""
