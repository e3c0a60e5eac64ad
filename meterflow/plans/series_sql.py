"""DuckDB SQL for the results of the series jobs."""

from meterflow.plans.inputs_sql import PARSED_READINGS, READINGS, daily_energy

SERIES_PROFILE = f"""
SELECT meter_id, count(*) AS raw_rows, count(*) - count(ts) AS bad_times, count(*) - count(power_kw) AS bad_powers,
       count(valid_ts) AS valid_rows, min(valid_ts) AS first_ts, max(valid_ts) AS last_ts,
       count(DISTINCT valid_ts::DATE) AS days, count(valid_ts) - count(DISTINCT valid_ts) AS repeated_rows,
       count(*) FILTER (received_at > valid_ts + INTERVAL 24 HOUR) AS late_rows
FROM (SELECT *, if(power_kw IS NULL, NULL, ts) AS valid_ts FROM ({PARSED_READINGS}))
WHERE meter_id IS NOT NULL GROUP BY meter_id
"""

READING_GAPS = f"""
SELECT meter_id, before_ts, after_ts, date_diff('second', before_ts, after_ts) AS gap_seconds,
       greatest(after_ts::DATE - before_ts::DATE - 1, 0)::INT AS empty_days
FROM (SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS before_ts, ts AS after_ts FROM ({READINGS}))
WHERE gap_seconds > 60
"""

ORDERED_MINUTE_SERIES = f"""
SELECT reading_id, meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) - 1 AS position,
       ts, power_kw, year(ts)::INT AS year, quarter(ts)::INT AS quarter, month(ts)::INT AS month,
       day(ts)::INT AS day_of_month, (isodow(ts) <= 5)::INT AS weekday
FROM ({READINGS})
"""

SLICE_TIME_RANGE = f"SELECT * FROM ({READINGS}) WHERE ts BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-07-01'"

SLICE_MONTH = f"SELECT * FROM ({READINGS}) WHERE strftime(ts, '%Y-%m') = '2024-11'"

DAILY_ENERGY = daily_energy(READINGS)

DAILY_MEANS = f"SELECT meter_id, ts::DATE AS day, avg(power_kw) AS mean_kw FROM ({READINGS}) GROUP BY ALL"

DAILY_MEAN_POWER = f"""
SELECT meter_id, day, mean_kw FROM ({DAILY_ENERGY}) LEFT JOIN ({DAILY_MEANS}) USING (meter_id, day)
"""

MONTHLY_ENERGY = f"""
SELECT meter_id, strftime(day, '%Y-%m') AS month, count(*) AS days,
       count(*) FILTER (readings > 0) AS observed_days, sum(energy_kwh) AS energy_kwh
FROM ({DAILY_ENERGY}) GROUP BY ALL
"""

PERIOD_TOTAL = f"""
SELECT meter_id, count(*) AS days, sum(energy_kwh) AS energy_kwh
FROM ({DAILY_ENERGY}) WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY ALL
"""
