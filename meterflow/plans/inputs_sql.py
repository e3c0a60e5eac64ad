"""DuckDB SQL for the cleaned inputs, and fragments shared by the other queries."""


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, or null if invalid."""
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_timestamp_sql(date: str, time: str) -> str:
    """Build SQL that parses a day-first date and a 24-hour time as a timestamp, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({date}, ' *[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} *') AND {date} NOT LIKE '%/0000%'
         AND regexp_full_match({time}, ' *([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *')
        THEN try_strptime(trim({date}) || ' ' || trim({time}), '%d/%m/%Y %H:%M:%S') END"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a yyyy-MM-dd date, or null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND {expr} NOT LIKE '%0000-%'
        THEN try_cast(trim({expr}) AS DATE) END"""


PARSED_READINGS = f"""
SELECT reading_id, meter_id, received_at,
       {parse_timestamp_sql("reading_date", "reading_time")} AS ts, {parse_decimal_sql("global_active_power")} AS power_kw
FROM meter_readings
"""

READINGS = f"""
SELECT reading_id, meter_id, ts, power_kw FROM ({PARSED_READINGS})
WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND power_kw IS NOT NULL
"""

MESSAGES = """
SELECT DISTINCT message_id, meter_id, ts, power_kw FROM meter_feed
WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND isfinite(power_kw)
"""

READINGS_AND_MESSAGES = f"({READINGS}) UNION ALL ({MESSAGES})"


def daily_energy(readings_sql: str) -> str:
    """Build SQL that aggregates a minute series into daily kWh, filling missing days with zero."""
    return f"""
WITH totals AS (
    SELECT meter_id, ts::DATE AS day, count(*) AS readings, sum(power_kw) / 60 AS energy_kwh
    FROM ({readings_sql}) GROUP BY ALL
), calendar AS (
    SELECT meter_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM totals GROUP BY meter_id
)
SELECT meter_id, day, coalesce(readings, 0) AS readings, coalesce(energy_kwh, 0) AS energy_kwh
FROM calendar LEFT JOIN totals USING (meter_id, day)
"""
