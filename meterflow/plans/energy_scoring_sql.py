"""DuckDB reference queries for the jobs that use the saved 30-day model."""

from meterflow.plans.features_sql import (
    FEATURE_NAMES,
    FEATURE_VECTOR,
    FEATURES_AT_ORIGIN,
    FORWARD_TARGET,
    REQUEST_VECTORS,
    WEATHER_SPLITS,
)
from meterflow.plans.series_sql import DAILY_ENERGY
from meterflow.plans.weather_sql import JOIN_DAILY_WEATHER


def _walk(input_sql: str) -> str:
    """Build the tree traversal CTEs: ``numbered`` (input rows with an ``id``) and ``leaves`` (leaf per row and tree)."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({input_sql})),
nodes AS MATERIALIZED (
    SELECT *, list_position({FEATURE_NAMES}, split_feature) AS feature
    FROM (SELECT tree_id, unnest(nodes, recursive := true) FROM energy_model_trees)
), walk AS (
    SELECT id, tree_id, 0 AS node_no FROM numbered, energy_model_trees
    WHERE len(list_filter(vector, lambda v: isfinite(v))) = len(vector)
    UNION ALL
    SELECT id, tree_id, if(vector[feature] < split_at, left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node_no) JOIN numbered USING (id) WHERE feature IS NOT NULL
), leaves AS (SELECT id, tree_id, leaf_kwh FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL)"""


def _with_predictions(input_sql: str) -> str:
    return f"""{_walk(input_sql)}
SELECT * EXCLUDE (id, vector)
FROM numbered LEFT JOIN (SELECT id, sum(leaf_kwh) AS predicted_kwh FROM leaves GROUP BY id) USING (id)
"""


def latest_forecast(features_sql: str, *extra_columns: str) -> str:
    """Build a query for each meter's forecast from its latest origin day, also selecting ``extra_columns``."""
    latest_sql = f"""SELECT *, {FEATURE_VECTOR} AS vector FROM ({features_sql})
        QUALIFY origin_day = max(origin_day) OVER (PARTITION BY meter_id)"""
    columns = ", ".join(
        [
            "meter_id",
            "origin_day",
            *extra_columns,
            "rolling_30_sum AS last_30_kwh",
            "predicted_kwh",
        ]
    )
    return f"SELECT {columns} FROM ({_with_predictions(latest_sql)})"


SCORE_FORECAST_REQUESTS = _with_predictions(REQUEST_VECTORS)

ALIGN_REQUESTS_WITH_ACTUALS = f"""
SELECT r.*, target_kwh AS actual_kwh, predicted_kwh - target_kwh AS error_kwh
FROM ({SCORE_FORECAST_REQUESTS}) r LEFT JOIN ({FORWARD_TARGET}) t ON t.meter_id = r.meter_id AND t.day = r.origin_day
"""

LATEST_FORECAST_30D = latest_forecast(FEATURES_AT_ORIGIN)

AVAILABLE_MONTHS = f"""
SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY month DESC)
          = least(2, count(*) OVER (PARTITION BY meter_id)) AS is_default
FROM (
    SELECT DISTINCT meter_id, strftime(day, '%Y-%m') AS month FROM ({JOIN_DAILY_WEATHER})
    QUALIFY day >= max(day) OVER (PARTITION BY meter_id) - 180
)
"""

_MONTH_ENDS = f"""
SELECT meter_id, origin_day, {FEATURE_VECTOR} AS vector
FROM ({FEATURES_AT_ORIGIN}) WHERE origin_day = last_day(origin_day)
"""

MONTH_BACKTEST = f"""
SELECT meter_id, month, origin_day, predicted_kwh, actual_kwh, days, predicted_kwh - actual_kwh AS error_kwh
FROM (
    SELECT meter_id, strftime(day, '%Y-%m') AS month, date_trunc('month', day)::DATE - 1 AS origin_day,
           sum(energy_kwh) AS actual_kwh, count(*) AS days
    FROM ({JOIN_DAILY_WEATHER}) GROUP BY ALL
)
JOIN ({AVAILABLE_MONTHS}) USING (meter_id, month) LEFT JOIN ({_with_predictions(_MONTH_ENDS)}) USING (meter_id, origin_day)
"""

_LABELLED = f"""
SELECT meter_id, day, split, target_kwh, rolling_30_sum, {FEATURE_VECTOR} AS vector FROM ({WEATHER_SPLITS})
"""

PREDICT_30D = f"""
SELECT meter_id, day, split, target_kwh AS actual_kwh, predicted_kwh, rolling_30_sum AS naive_kwh,
       predicted_kwh - target_kwh AS error_kwh
FROM ({_with_predictions(_LABELLED)})
"""

REGRESSION_METRICS = f"""
SELECT meter_id, split, model, count(*) AS days, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       if(max(actual_kwh) - min(actual_kwh) >= 1e-9, 1 - avg(e * e) / var_pop(actual_kwh), NULL) AS r2
FROM (
    SELECT *, unnest(['saved', 'naive']) AS model, unnest([predicted_kwh, naive_kwh]) - actual_kwh AS e
    FROM ({PREDICT_30D})
) GROUP BY ALL
"""

_TEST_FORECASTS = _with_predictions(f"{_LABELLED} WHERE split = 'test'")


def _reconcile_forecasts(forecasts_sql: str) -> str:
    return f"""
SELECT p.meter_id, first_day, last_day, test_rows, count(*) AS days, sum(energy_kwh) AS actual_total_kwh,
       predicted_total_kwh
FROM (
    SELECT meter_id, min(day) AS first_day, max(day) AS last_day, count(*) AS test_rows,
           sum(predicted_kwh / 30) AS predicted_total_kwh
    FROM ({forecasts_sql}) GROUP BY meter_id
) p JOIN ({DAILY_ENERGY}) d ON d.meter_id = p.meter_id AND d.day BETWEEN first_day AND last_day GROUP BY ALL
"""


RECONCILE_TOTALS = _reconcile_forecasts(_TEST_FORECASTS)

_LAST_30 = f"""
SELECT * FROM ({_TEST_FORECASTS}) QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY day DESC) <= 30
"""

RECONCILE_LAST_30 = f"SELECT * EXCLUDE (test_rows) FROM ({_reconcile_forecasts(_LAST_30)}) WHERE test_rows = 30"

FEATURE_IMPORTANCE = """
SELECT split_feature AS feature, count(*) AS splits,
       row_number() OVER (ORDER BY count(*) DESC, split_feature)::INT AS importance_rank
FROM (SELECT unnest(nodes, recursive := true) FROM energy_model_trees)
WHERE split_feature IS NOT NULL GROUP BY split_feature
"""

BOOSTING_LEARNING_CURVE = f"""{_walk(_LABELLED)}, errors AS (
    SELECT tree_id, split, sum(leaf_kwh) OVER (PARTITION BY id ORDER BY tree_id) - target_kwh AS e
    FROM leaves JOIN numbered USING (id)
), curve AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY tree_id)::INT AS round_no,
           sqrt(avg(e * e) FILTER (split = 'train')) AS train_rmse,
           sqrt(avg(e * e) FILTER (split = 'test')) AS test_rmse
    FROM errors GROUP BY tree_id
), tracked AS (
    SELECT *, arg_min(round_no, (test_rmse, round_no)) OVER (ORDER BY round_no) AS best FROM curve
), stop AS (
    SELECT round_no AS last_round, best FROM tracked
    WHERE round_no - best = 10 OR round_no = (SELECT max(round_no) FROM curve) ORDER BY round_no LIMIT 1
)
SELECT curve.*, round_no = best AS is_best FROM curve JOIN stop ON round_no <= last_round
"""
