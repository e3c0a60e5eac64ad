"""DuckDB SQL for the results of the jobs that prepare next-minute samples."""

from meterflow.plans.inputs_sql import MESSAGES, READINGS

BOUNDS = f"""
SELECT meter_id, min(power_kw) AS min_kw, max(power_kw) AS max_kw, if(max_kw = min_kw, 1, max_kw - min_kw) AS span
FROM ({READINGS}) GROUP BY meter_id
"""

MINMAX_SCALE = f"""
SELECT reading_id, meter_id, ts, power_kw, min_kw, max_kw, (power_kw - min_kw) / span AS scaled
FROM ({READINGS}) JOIN ({BOUNDS}) USING (meter_id)
"""

SCALE_FEED_WITH_SAVED_BOUNDS = f"""
SELECT message_id, meter_id, power_kw, (power_kw - min_kw) / span AS scaled, scaled * span + min_kw AS restored_kw,
       power_kw < min_kw OR power_kw > max_kw AS out_of_range
FROM ({MESSAGES}) LEFT JOIN ({BOUNDS}) USING (meter_id)
"""

HOLDOUT_BY_FRACTION = f"""
SELECT reading_id, meter_id, ts,
       if(row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id)
          <= count(*) OVER (PARTITION BY meter_id) * 4 // 5, 'train', 'test') AS split
FROM ({READINGS})
"""

LOOKBACK_WINDOWS = f"""
SELECT reading_id, meter_id, ts, split,
       list(scaled) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS history, scaled AS target
FROM ({MINMAX_SCALE}) JOIN ({HOLDOUT_BY_FRACTION}) USING (reading_id, meter_id, ts)
WINDOW w AS (PARTITION BY meter_id, split ORDER BY ts, reading_id)
QUALIFY row_number() OVER w > 30 AND lead(reading_id) OVER w IS NOT NULL
"""

FEED_STARTS = f"SELECT meter_id, arg_min(ts, message_id) AS start_ts FROM ({MESSAGES}) GROUP BY meter_id"


def select_warm_up_readings(start_times_sql: str) -> str:
    """Build SQL that selects archived readings from the 30 minutes before each meter's ``start_ts``."""
    return f"""
SELECT reading_id, meter_id, ts, power_kw FROM ({READINGS}) JOIN ({start_times_sql}) USING (meter_id)
WHERE ts BETWEEN start_ts - INTERVAL 30 MINUTE AND start_ts - INTERVAL 1 MINUTE
"""


WARM_START = f"""
SELECT meter_id, start_ts, coalesce(len(powers), 0) AS readings,
       coalesce(powers[greatest(len(powers) - 29, 1):], []) AS history, readings >= 30 AS ready
FROM ({FEED_STARTS}) LEFT JOIN (
    SELECT meter_id, list(power_kw ORDER BY ts, reading_id) AS powers FROM ({select_warm_up_readings(FEED_STARTS)}) GROUP BY meter_id
) USING (meter_id)
"""
