"""DuckDB reference queries for the engine streams after all input is processed."""

from haulwatch.relations_sql import WITH_RELATIONS

SENSOR_DEDUP_STREAM = f"""{WITH_RELATIONS}
SELECT DISTINCT vehicle_id, ts, engine_temperature, average_rpm FROM readings
"""

ENGINE_SESSIONS_STREAM = f"""{WITH_RELATIONS},
paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) AS pause FROM readings
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000) OVER (PARTITION BY vehicle_id ORDER BY ts) AS breaks
    FROM paused
)
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    max(engine_temperature) AS max_temperature, max(average_rpm) AS max_rpm,
    count(*) FILTER (engine_temperature > 210) AS overheat_alerts,
    count(*) FILTER (average_rpm > 7500) AS rpm_alerts
FROM numbered
GROUP BY vehicle_id, breaks
"""

RPM_OVERHEAT_PATTERN_STREAM = f"""{WITH_RELATIONS},
onsets AS (
    SELECT log_seq, vehicle_id, ts, engine_temperature
    FROM readings
    WHERE engine_temperature IS NOT NULL
    QUALIFY engine_temperature > 210
        AND lag(engine_temperature, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY ts, log_seq) <= 210
)
SELECT onsets.*, count(*) AS rpm_alerts, min(cause.ts) AS first_rpm_ts, max(average_rpm) AS max_rpm
FROM onsets JOIN readings cause USING (vehicle_id)
WHERE average_rpm > 7500 AND onsets.ts - cause.ts BETWEEN 1 AND 300000
GROUP BY ALL
"""

OVERHEAT_POSITIONS_STREAM = f"""{WITH_RELATIONS}
SELECT r.log_seq, r.vehicle_id, r.ts, engine_temperature, f.ts AS fix_ts, lat, lon
FROM readings r LEFT JOIN fixes f ON f.vehicle_id = r.vehicle_id
    AND f.ts BETWEEN r.ts - 30000 AND r.ts + 30000
WHERE engine_temperature > 210
QUALIFY row_number() OVER (PARTITION BY r.log_seq ORDER BY abs(f.ts - r.ts), f.ts, f.log_seq) = 1
"""
