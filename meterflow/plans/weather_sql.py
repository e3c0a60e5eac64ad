"""DuckDB SQL equivalents of the weather jobs."""

from meterflow.plans.inputs_sql import parse_date_sql
from meterflow.plans.series_sql import DAILY_ENERGY


def for_each_measure(template: str) -> str:
    """Build a select list by applying ``template`` to each measure, with ``{m}`` as the column placeholder."""
    return ", ".join(
        f"{template.format(m=name)} AS {name}"
        for name in ("tavg", "tmin", "tmax", "prcp", "wspd")
    )


NORMALIZE_WEATHER = f"""
SELECT station_id, day, {for_each_measure("if(isfinite({m}), {m}, NULL)")}
FROM (
    SELECT report_id, station_id, {parse_date_sql("report_date")} AS day, temp_mean_c AS tavg, temp_min_c AS tmin,
           temp_max_c AS tmax, precipitation_mm AS prcp, windspeed_10m_max_kmh AS wspd
    FROM weather_daily
)
WHERE station_id IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY report_id DESC) = 1
"""

_FILL_WINDOWS = """
WINDOW upto AS (PARTITION BY station_id ORDER BY day ROWS UNBOUNDED PRECEDING),
       onward AS (PARTITION BY station_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

_INTERPOLATION_TEMPLATE = """coalesce(
    {m},
    last_value({m} IGNORE NULLS) OVER upto
        + (first_value({m} IGNORE NULLS) OVER onward - last_value({m} IGNORE NULLS) OVER upto)
        * (day - max(if({m} IS NULL, NULL, day)) OVER upto)
        / (min(if({m} IS NULL, NULL, day)) OVER onward - max(if({m} IS NULL, NULL, day)) OVER upto),
    last_value({m} IGNORE NULLS) OVER upto)"""


def interpolate_measures(weather_sql: str) -> str:
    """Build a query that interpolates missing measures in each station's daily series."""
    return f"SELECT station_id, day, {for_each_measure(_INTERPOLATION_TEMPLATE)} FROM ({weather_sql}) {_FILL_WINDOWS}"


INTERPOLATE_WEATHER = interpolate_measures(NORMALIZE_WEATHER)

BACKFILL_WEATHER = f"""
SELECT station_id, day, {for_each_measure("first_value({m} IGNORE NULLS) OVER onward")}
FROM ({NORMALIZE_WEATHER}) {_FILL_WINDOWS}
"""


def with_weather(daily_sql: str, weather_sql: str = INTERPOLATE_WEATHER) -> str:
    """Build a query that joins each meter's daily kWh to its station's weather."""
    return f"""
SELECT meter_id, day, station_id, energy_kwh, tavg, tmin, tmax, prcp, wspd
FROM ({daily_sql}) JOIN meters USING (meter_id) JOIN ({weather_sql}) USING (station_id, day)
"""


JOIN_DAILY_WEATHER = with_weather(DAILY_ENERGY)

WEATHER_COVERAGE = f"""
WITH totals AS (
    SELECT meter_id, count(*) AS days, count(station_id) AS joined_days,
           count(tavg + tmin + tmax + prcp + wspd) AS complete_days,
           sum(if(station_id IS NULL, daily.energy_kwh, 0)) AS lost_kwh
    FROM ({DAILY_ENERGY}) daily LEFT JOIN ({JOIN_DAILY_WEATHER}) USING (meter_id, day) GROUP BY meter_id
)
SELECT totals.meter_id,
       CASE WHEN meters.meter_id IS NULL THEN 'unlisted' WHEN station_id IS NULL THEN 'no_station'
            WHEN joined_days = 0 THEN 'no_weather' WHEN joined_days < days THEN 'gaps' ELSE 'covered' END AS status,
       days, joined_days, complete_days, lost_kwh
FROM totals LEFT JOIN meters ON totals.meter_id = meters.meter_id
"""
