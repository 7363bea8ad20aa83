"""DuckDB reference queries for the status and signal loss streams after all input is processed."""

from haulwatch.relations_sql import WITH_RELATIONS

VEHICLE_STATUS_STREAM = f"""{WITH_RELATIONS},
positions AS (
    SELECT DISTINCT ON (vehicle_id) vehicle_id, ts AS position_ts, lat, lon
    FROM fixes ORDER BY ts DESC, log_seq DESC
),
engines AS (
    SELECT DISTINCT ON (vehicle_id) vehicle_id, ts AS engine_ts, engine_temperature, average_rpm
    FROM readings ORDER BY ts DESC, log_seq DESC
)
SELECT * EXCLUDE (vehicle_brand)
FROM (FROM positions FULL JOIN engines USING (vehicle_id))
LEFT JOIN vehicle_description USING (vehicle_id)
"""

SIGNAL_LOSS_STREAM = """
WITH signs AS (
    SELECT DISTINCT vehicle_id, timezone('UTC', arrived_at) AS heard FROM vehicle_location
)
SELECT vehicle_id, heard AS silent_since,
    lead(heard) OVER (PARTITION BY vehicle_id ORDER BY heard) AS back_at
FROM signs
QUALIFY vehicle_id IS NOT NULL
    AND coalesce(back_at, max(heard) OVER ()) > heard + INTERVAL 30 MINUTE
"""
