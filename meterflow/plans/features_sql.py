"""DuckDB SQL for the results of the feature jobs."""

from meterflow.plans.series_sql import DAILY_ENERGY
from meterflow.plans.weather_sql import JOIN_DAILY_WEATHER, for_each_measure

FEATURE_NAMES = [
    "tavg",
    "tmin",
    "tmax",
    "prcp",
    "wspd",
    "lag_1",
    "lag_7",
    "lag_365",
    "rolling_30_mean",
    "rolling_30_sum",
    "month",
    "quarter",
    "dayofweek",
    "dayofyear",
]
FEATURE_VECTOR = f"[{', '.join(FEATURE_NAMES)}]::DOUBLE[]"

_CALENDAR = """month(day)::INT AS month, quarter(day)::INT AS quarter,
       (isodow(day) - 1)::INT AS dayofweek, dayofyear(day)::INT AS dayofyear"""
_TARGET = (
    "if(count(*) OVER next_30 = 30, sum(energy_kwh) OVER next_30, NULL) AS target_kwh"
)
_LAGS = ", ".join(
    f"lag(energy_kwh, {offset}) OVER w AS lag_{offset}" for offset in (1, 7, 365)
)
_WINDOWS = """
WINDOW w AS (PARTITION BY meter_id ORDER BY day),
       last_30 AS (w ROWS 29 PRECEDING),
       next_30 AS (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING),
       onward AS (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

DAILY_FEATURES = f"""
SELECT meter_id, day, energy_kwh, {_LAGS},
       if(count(*) OVER last_30 = 30, avg(energy_kwh) OVER last_30, NULL) AS rolling_30_mean,
       if(count(*) OVER last_30 = 30, sum(energy_kwh) OVER last_30, NULL) AS rolling_30_sum,
       avg(energy_kwh) OVER last_30 AS partial_30_mean, sum(energy_kwh) OVER last_30 AS partial_30_sum, {_CALENDAR}
FROM ({DAILY_ENERGY}) {_WINDOWS}
"""

FORWARD_TARGET = (
    f"SELECT meter_id, day, energy_kwh, {_TARGET} FROM ({DAILY_ENERGY}) {_WINDOWS}"
)

TRAINING_TABLE = f"""
SELECT features.* EXCLUDE (partial_30_mean, partial_30_sum), target_kwh
FROM ({DAILY_FEATURES}) features JOIN ({FORWARD_TARGET}) USING (meter_id, day)
WHERE lag_365 IS NOT NULL AND target_kwh IS NOT NULL
"""

TRAINING_TABLE_WEATHER = f"""
WITH unfilled AS (
    SELECT *, {_LAGS}, avg(energy_kwh) OVER last_30 AS rolling_30_mean,
           sum(energy_kwh) OVER last_30 AS rolling_30_sum, {_TARGET}
    FROM ({JOIN_DAILY_WEATHER}) {_WINDOWS}
), filled AS (
    SELECT meter_id, day, energy_kwh, {for_each_measure("first_value({m} IGNORE NULLS) OVER onward")},
           first_value(lag_1 IGNORE NULLS) OVER onward AS lag_1, first_value(lag_7 IGNORE NULLS) OVER onward AS lag_7,
           first_value(lag_365 IGNORE NULLS) OVER onward AS lag_365,
           rolling_30_mean, rolling_30_sum, {_CALENDAR}, target_kwh
    FROM unfilled {_WINDOWS}
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
"""


def serving_features(daily_with_weather_sql: str) -> str:
    """Build SQL for each origin day's serving features, using self-joins on date for the lags."""
    return f"""
WITH history AS MATERIALIZED ({daily_with_weather_sql}), origins AS (SELECT *, {_CALENDAR} FROM history)
SELECT o.meter_id, o.day AS origin_day, {for_each_measure("o.{m}")},
       a.energy_kwh AS lag_1, b.energy_kwh AS lag_7, c.energy_kwh AS lag_365,
       avg(o.energy_kwh) OVER recent AS rolling_30_mean, sum(o.energy_kwh) OVER recent AS rolling_30_sum,
       month, quarter, dayofweek, dayofyear
FROM origins o
LEFT JOIN history a ON a.meter_id = o.meter_id AND a.day = o.day - 1
LEFT JOIN history b ON b.meter_id = o.meter_id AND b.day = o.day - 7
LEFT JOIN history c ON c.meter_id = o.meter_id AND c.day = o.day - 365
WINDOW recent AS (PARTITION BY o.meter_id ORDER BY o.day RANGE INTERVAL 29 DAY PRECEDING)
"""


FEATURES_AT_ORIGIN = serving_features(JOIN_DAILY_WEATHER)

TRAINING_SERVING_SKEW = f"""
SELECT meter_id, feature, count(*) AS compared, count(*) - count(served) AS serving_null,
       count(*) FILTER (abs(served - trained) > 0.000001) AS differing
FROM (
    SELECT t.meter_id, unnest(['lag_1', 'lag_7', 'lag_365', 'rolling_30_mean', 'rolling_30_sum']) AS feature,
           unnest([t.lag_1, t.lag_7, t.lag_365, t.rolling_30_mean, t.rolling_30_sum]) AS trained,
           unnest([s.lag_1, s.lag_7, s.lag_365, s.rolling_30_mean, s.rolling_30_sum]) AS served
    FROM ({TRAINING_TABLE_WEATHER}) t JOIN ({FEATURES_AT_ORIGIN}) s ON s.meter_id = t.meter_id AND s.origin_day = t.day
) GROUP BY ALL
"""

REQUEST_VECTORS = f"""
SELECT request_id, meter_id, origin_day, {FEATURE_VECTOR} AS vector
FROM (SELECT DISTINCT * REPLACE (coalesce(prcp, 0) AS prcp, coalesce(wspd, 0) AS wspd) FROM forecast_requests)
"""

ASSEMBLE_FEATURE_VECTORS = f"""
SELECT request_id, if(missing = '', vector, NULL) AS features, missing
FROM (
    SELECT *, coalesce(array_to_string(
        list_filter({FEATURE_NAMES}, lambda name, i: isfinite(vector[i]) IS NOT TRUE), ','), '') AS missing
    FROM ({REQUEST_VECTORS})
)
"""


def with_holdout(labelled_sql: str, days: int) -> str:
    """Build SQL that adds the per-meter holdout cutoff and train/test split to labelled daily rows."""
    return f"""
SELECT *, max(day) OVER (PARTITION BY meter_id) - {days} AS cutoff_day,
       if(day <= max(day) OVER (PARTITION BY meter_id) - {days}, 'train', 'test') AS split
FROM ({labelled_sql})
"""


PLAIN_SPLITS = with_holdout(TRAINING_TABLE, 365)
WEATHER_SPLITS = with_holdout(TRAINING_TABLE_WEATHER, 180)

HOLDOUT_BY_TIME = f"SELECT meter_id, day, cutoff_day, split FROM ({PLAIN_SPLITS})"

HOLDOUT_READINESS = " UNION ALL ".join(f"""
SELECT meter_id, '{variant}' AS variant, max(cutoff_day) AS cutoff_day,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       CASE WHEN test_rows = 0 THEN 'empty' WHEN train_rows = 0 THEN 'no_train' ELSE 'ready' END AS status
FROM (SELECT DISTINCT meter_id FROM ({DAILY_ENERGY})) LEFT JOIN ({splits_sql}) USING (meter_id) GROUP BY meter_id
""" for variant, splits_sql in (("plain", PLAIN_SPLITS), ("weather", WEATHER_SPLITS)))
