"""DuckDB SQL for the results of the ingest jobs."""

from meterflow.plans.inputs_sql import (
    PARSED_READINGS,
    READINGS,
    parse_decimal_sql,
    parse_date_sql,
    parse_timestamp_sql,
)


def _file_line_ctes(table: str, delimiter: str) -> str:
    return f"""
texts AS (
    SELECT *, string_split(replace(nullif(regexp_replace(content, '^' || chr(65279), ''), ''),
                                   chr(13) || chr(10), chr(10)), chr(10)) AS all_lines
    FROM {table}
), files AS (
    SELECT * EXCLUDE (content, all_lines), string_split(all_lines[1], '{delimiter}') AS header FROM texts
), lines AS (
    SELECT files.*, line_no::INT AS line_no, string_split(line, '{delimiter}') AS fields
    FROM (SELECT file_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no FROM texts)
    JOIN files USING (file_id)
    WHERE line_no > 1 AND trim(line, ' ') <> ''
)"""


def _field(column_name: str) -> str:
    return f"fields[list_position(header, '{column_name}')]"


_METER_LINES = f"""
WITH {_file_line_ctes("meter_files", ";")}, parsed AS (
    SELECT file_id, line_no, meter_id,
           {parse_timestamp_sql(_field("Date"), _field("Time"))} AS ts, {parse_decimal_sql(_field("Global_active_power"))} AS power_kw
    FROM lines
)"""

CLEAN_READINGS = f"SELECT *, power_kw / 60 AS energy_kwh FROM ({READINGS})"

INGEST_METER_FILES = f"""{_METER_LINES}
SELECT * FROM parsed WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND power_kw IS NOT NULL
"""

VALIDATE_METER_FILES = f"""{_METER_LINES}, counted AS (
    SELECT file_id, header, list_has_all(header, ['Date', 'Time', 'Global_active_power']) AS usable,
           count(line_no) AS data_lines, data_lines - count(ts) AS times, data_lines - count(power_kw) AS powers,
           min(line_no) FILTER (ts IS NULL) AS first_bad
    FROM files LEFT JOIN parsed USING (file_id) GROUP BY ALL
)
SELECT file_id,
       CASE WHEN header IS NULL THEN 'empty' WHEN NOT usable THEN 'missing_column'
            WHEN times > 0 THEN 'bad_time' ELSE 'ok' END AS status,
       coalesce(len(header), 0)::INT AS header_columns, data_lines,
       if(usable, times, NULL) AS bad_times, if(usable, first_bad, NULL) AS first_bad_line,
       if(usable, powers, NULL) AS bad_powers
FROM counted
"""

INGEST_WEATHER_FILES = f"""
WITH {_file_line_ctes("weather_files", ",")}
SELECT file_id, line_no, station_id, {parse_date_sql(_field("date"))} AS day,
       {parse_decimal_sql(_field("temp_mean_C"))} AS tavg,
       {parse_decimal_sql(_field("temp_min_C"))} AS tmin,
       {parse_decimal_sql(_field("temp_max_C"))} AS tmax,
       if('precipitation_mm' IN header, {parse_decimal_sql(_field("precipitation_mm"))}, 0) AS prcp,
       if('windspeed_10m_max_kmh' IN header, {parse_decimal_sql(_field("windspeed_10m_max_kmh"))}, 0) AS wspd
FROM lines
WHERE station_id IS NOT NULL AND list_has_all(header, ['date', 'temp_mean_C', 'temp_min_C', 'temp_max_C'])
QUALIFY bool_and({parse_date_sql(_field("date"))} IS NOT NULL) OVER (PARTITION BY file_id)
"""

_IMPORTED_LINES = f"""
SELECT meter_id, {parse_timestamp_sql(_field("Date"), _field("Time"))}, {parse_decimal_sql(_field("Global_active_power"))}, true
FROM lines WHERE list_has_all(header, ['Date', 'Time', 'Global_active_power'])
"""

IMPORT_METER_EXPORTS = f"""
WITH {_file_line_ctes("meter_files", ";")}, checked AS (
    SELECT meter_id, [name FOR name IN ['Date', 'Time', 'Global_active_power']
                      IF NOT coalesce(list_contains(header, name), false)] AS lacks
    FROM files
), per_meter_files AS (
    SELECT meter_id, count(*) FILTER (lacks = []) AS imported, count(*) - imported AS refused,
           flatten(list(lacks)) AS lacking
    FROM checked GROUP BY meter_id
), per_meter_rows AS (
    SELECT meter_id, count(*) AS raw, count(*) FILTER (is_added) AS added,
           count(power_kw) FILTER (ts IS NOT NULL) AS valid, sum(power_kw) FILTER (ts IS NOT NULL) / 60 AS kwh
    FROM (SELECT meter_id, ts, power_kw, false AS is_added FROM ({PARSED_READINGS}) UNION ALL {_IMPORTED_LINES})
    GROUP BY meter_id
)
SELECT meter_id, coalesce(imported, 0) AS imported_files, coalesce(refused, 0) AS refused_files,
       concat_ws(',', if('Date' IN lacking, 'Date', NULL), if('Time' IN lacking, 'Time', NULL),
                 if('Global_active_power' IN lacking, 'Global_active_power', NULL)) AS missing_headers,
       coalesce(raw, 0) AS raw_rows, coalesce(added, 0) AS added_rows, coalesce(valid, 0) AS valid_rows,
       coalesce(kwh, 0) AS energy_kwh
FROM per_meter_files FULL JOIN per_meter_rows USING (meter_id) WHERE meter_id IS NOT NULL
"""
