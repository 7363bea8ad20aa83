"""DuckDB reference queries for the batch alerting jobs."""

from haulwatch.relations_sql import WITH_RELATIONS

VEHICLE_SPEED = f"""{WITH_RELATIONS}
SELECT log_seq, vehicle_id, lat AS latitude, lon AS longitude, prev_lat AS prev_latitude,
    prev_lon AS prev_longitude, ts, prev_ts, if(prev_ts IS NULL, 0, speed_kmh) AS speed_kmh
FROM moves
"""

ALERTS_ENRICHED = f"""{WITH_RELATIONS}
SELECT * FROM raised LEFT JOIN vehicle_description USING (vehicle_id)
"""

ALERTS_ENRICHED_CURRENT = f"""{WITH_RELATIONS}
SELECT * FROM newest_raised LEFT JOIN vehicle_description USING (vehicle_id)
"""

TELEMETRY_BACKFILL_JOB = f"""{WITH_RELATIONS}
SELECT raised.*, epoch_ms(ts) AS event_time, vehicle_brand, driver_name, license_plate
FROM raised LEFT JOIN vehicle_description USING (vehicle_id)
"""

ALERTS_CURRENT_MERGE = f"""{WITH_RELATIONS},
stored AS (SELECT vehicle_id, alert_type, alert_value, ts FROM last_logged WHERE NOT deleted),
written AS (
    SELECT candidate.*, if(stored.vehicle_id IS NULL, 'inserted', 'updated') AS action
    FROM newest_raised candidate LEFT JOIN stored USING (vehicle_id)
    WHERE stored.ts IS NULL OR stored.ts < candidate.ts
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN written USING (vehicle_id)
"""

SENSOR_ALERTS_LOCATED = f"""{WITH_RELATIONS},
last_of_ts AS (
    SELECT * FROM fixes QUALIFY log_seq = max(log_seq) OVER (PARTITION BY vehicle_id, ts)
)
SELECT a.*, lat, lon, a.ts - f.ts AS fix_age_ms
FROM raised a ASOF LEFT JOIN last_of_ts f ON a.vehicle_id = f.vehicle_id AND a.ts >= f.ts
WHERE alert_type <> 'EXCESSIVE_SPEED'
"""

THRESHOLD_SWEEP = f"""{WITH_RELATIONS},
trials(alert_type, threshold) AS (
    SELECT 'EXCESSIVE_SPEED', unnest([100, 110, 120, 130, 140])
    UNION ALL SELECT 'ENGINE_OVERHEAT', unnest([190, 200, 210, 220, 230])
    UNION ALL SELECT 'EXCESSIVE_RPM', unnest([6500, 7000, 7500, 8000, 8500])
)
SELECT alert_type, threshold, count(measure) AS measured,
    count(*) FILTER (measure > threshold) AS alerts,
    count(DISTINCT vehicle_id) FILTER (measure > threshold) AS vehicles
FROM trials LEFT JOIN measures USING (alert_type)
GROUP BY ALL
"""

DRIVER_SCORECARD = f"""{WITH_RELATIONS},
driving AS (
    SELECT vehicle_id, sum(km) AS km, count(*) FILTER (speed_kmh > 120) AS speeding
    FROM moves WHERE driven GROUP BY ALL
),
engines AS (
    SELECT vehicle_id, count(*) FILTER (engine_temperature > 210) AS overheats,
        count(*) FILTER (average_rpm > 7500) AS revs
    FROM readings GROUP BY ALL
)
SELECT *, if(km < 1, NULL, 100 * (speed_alerts + overheat_alerts + rpm_alerts) / km)
    AS alerts_per_100km
FROM (
    SELECT driver_name, count(*) AS vehicles, coalesce(sum(km), 0) AS km,
        coalesce(sum(speeding), 0)::BIGINT AS speed_alerts,
        coalesce(sum(overheats), 0)::BIGINT AS overheat_alerts,
        coalesce(sum(revs), 0)::BIGINT AS rpm_alerts
    FROM vehicle_description
    LEFT JOIN driving USING (vehicle_id)
    LEFT JOIN engines USING (vehicle_id)
    GROUP BY driver_name
)
"""
