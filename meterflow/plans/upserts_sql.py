"""DuckDB SQL that fully recomputes the upserted tables."""

from meterflow.plans.features_sql import TRAINING_TABLE
from meterflow.plans.ingest_sql import INGEST_WEATHER_FILES
from meterflow.plans.inputs_sql import (
    PARSED_READINGS,
    READINGS_AND_MESSAGES,
    daily_energy,
)
from meterflow.plans.series_sql import DAILY_ENERGY
from meterflow.plans.weather_sql import NORMALIZE_WEATHER, for_each_measure

UPSERT_DAILY_ENERGY = f"""
SELECT merged.*, CASE WHEN archived.readings IS NULL THEN 'inserted'
                      WHEN merged.readings > archived.readings THEN 'updated' ELSE 'kept' END AS change
FROM ({daily_energy(READINGS_AND_MESSAGES)}) merged LEFT JOIN ({DAILY_ENERGY}) archived USING (meter_id, day)
"""

UPSERT_WEATHER = f"""
SELECT station_id, day, {for_each_measure("if(file_id IS NULL, reported.{m}, downloaded.{m})")}, file_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN reported.day IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM ({NORMALIZE_WEATHER}) reported FULL JOIN (
    SELECT * FROM ({INGEST_WEATHER_FILES})
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY file_id DESC, line_no DESC) = 1
) downloaded USING (station_id, day)
"""

REFRESH_TRAINING_TABLE = f"""
SELECT labelled.*, (day BETWEEN first_day + 365 AND last_day - 30) IS NOT TRUE AS is_new
FROM ({TRAINING_TABLE}) labelled LEFT JOIN (
    SELECT meter_id, min(ts)::DATE AS first_day, max(ts)::DATE AS last_day FROM ({PARSED_READINGS})
    WHERE power_kw IS NOT NULL AND received_at < TIMESTAMP '2024-10-01' GROUP BY meter_id
) USING (meter_id)
"""
