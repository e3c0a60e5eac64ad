"""DuckDB SQL for the results of the jobs that use the saved next-minute model."""

from meterflow.plans.inputs_sql import READINGS
from meterflow.plans.power_samples_sql import (
    BOUNDS,
    LOOKBACK_WINDOWS,
    select_warm_up_readings,
)

NETWORK_OUTPUT = """sum(
    dense_weight / (1 + exp(-list_dot_product(output_weights, history) - output_bias))
    * tanh(tanh(list_dot_product(cell_weights, history) + cell_bias)
           / (1 + exp(-list_dot_product(input_weights, history) - input_bias)))
) + any_value(dense_bias)"""


def predict_power(samples_sql: str, id_col: str) -> str:
    """Build SQL that computes ``predicted_kw`` for each row of ``samples_sql`` with a full scaled ``history``."""
    return f"""
SELECT {id_col}, output * span + min_kw AS predicted_kw
FROM (
    SELECT {id_col}, meter_id, {NETWORK_OUTPUT} AS output
    FROM ({samples_sql}), power_model_units WHERE len(history) = 30 AND {id_col} IS NOT NULL GROUP BY ALL
) JOIN ({BOUNDS}) USING (meter_id)
"""


def with_history(series_sql: str, order_by: str) -> str:
    """Build SQL that adds a ``history`` of up to 30 preceding scaled power values, dropping meters without bounds."""
    return f"""
SELECT *, list((power_kw - min_kw) / span)
          OVER (PARTITION BY meter_id ORDER BY {order_by} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS history
FROM ({series_sql}) JOIN ({BOUNDS}) USING (meter_id)
"""


PREDICT_NEXT_MINUTE = f"""
WITH samples AS MATERIALIZED ({LOOKBACK_WINDOWS})
SELECT reading_id, meter_id, ts, split, power_kw AS actual_kw, predicted_kw, power_kw - predicted_kw AS error_kw
FROM samples JOIN ({READINGS}) USING (reading_id, meter_id, ts)
JOIN ({predict_power("FROM samples", "reading_id")}) USING (reading_id)
"""

NEXT_MINUTE_METRICS = f"""
SELECT meter_id, split, count(*) AS samples, avg(abs(error_kw)) AS mae_kw, sqrt(avg(error_kw ** 2)) AS rmse_kw,
       avg(abs(step_kw)) AS naive_mae_kw, sqrt(avg(step_kw ** 2)) AS naive_rmse_kw
FROM ({PREDICT_NEXT_MINUTE}) JOIN (
    SELECT reading_id, power_kw - lag(power_kw) OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS step_kw
    FROM ({READINGS})
) USING (reading_id) GROUP BY ALL
"""

FIRST_TEST_PREDICTIONS = f"""
SELECT meter_id, (row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) - 1)::INT AS step,
       reading_id, ts, actual_kw, predicted_kw
FROM ({PREDICT_NEXT_MINUTE}) WHERE split = 'test' QUALIFY step < 200
"""

_MONTH_STARTS = "SELECT meter_id, min(ts) AS start_ts FROM in_month GROUP BY meter_id"
_MONTH_SERIES = with_history(
    f"FROM in_month UNION ALL {select_warm_up_readings(_MONTH_STARTS)}",
    "ts, reading_id",
)


def predict_month(month_start_sql: str) -> str:
    """Build SQL that simulates live scoring for every reading in the month starting at ``month_start_sql``."""
    return f"""
WITH in_month AS (SELECT * FROM ({READINGS}) WHERE date_trunc('month', ts) = ({month_start_sql}))
SELECT reading_id, meter_id, ts, power_kw AS actual_kw, predicted_kw, power_kw - predicted_kw AS error_kw
FROM in_month LEFT JOIN ({predict_power(_MONTH_SERIES, "reading_id")}) USING (reading_id)
"""


_LATEST_MONTHS = f"SELECT DISTINCT date_trunc('month', ts) AS start FROM ({READINGS}) ORDER BY start DESC LIMIT 2"
MONTH_NEXT_MINUTE_BACKTEST = predict_month(f"SELECT min(start) FROM ({_LATEST_MONTHS})")

APPEND_PREDICTIONS = f"""
WITH scored AS MATERIALIZED (SELECT reading_id, meter_id, ts, actual_kw, predicted_kw FROM ({PREDICT_NEXT_MINUTE}))
SELECT 1 AS run_no, * FROM scored WHERE ts < TIMESTAMP '2024-07-01'
UNION ALL
SELECT 2 AS run_no, * FROM scored WHERE ts >= TIMESTAMP '2024-06-01'
"""
