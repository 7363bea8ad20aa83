"""DuckDB reference queries for the alert log batch jobs."""

from haulwatch.relations_sql import WITH_RELATIONS

WITH_DISTINCT_ALERTS = f"""{WITH_RELATIONS},
distinct_alerts AS (
    SELECT DISTINCT vehicle_id, alert_type, alert_value, ts, epoch_ms(ts)::DATE AS alert_date
    FROM logged
    WHERE alert_type IS NOT NULL AND ts >= 0 AND ts < 4e12
)"""

ALERT_LOG_COMPACTION = f"""{WITH_RELATIONS}
SELECT vehicle_id, log_seq, deleted, alert_type, alert_value, ts,
    (SELECT count(*) - 1 FROM alert_log WHERE vehicle_id = kept.vehicle_id) AS superseded
FROM last_logged kept
"""

ALERT_CHANGELOG = """
SELECT log_seq, vehicle_id,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN alert IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    earlier.alert_type AS old_type, earlier.alert_value AS old_value, earlier.ts AS old_ts,
    alert.alert_type AS new_type, alert.alert_value AS new_value, alert.ts AS new_ts
FROM (
    SELECT *, lag(alert) OVER (PARTITION BY vehicle_id ORDER BY log_seq) AS earlier FROM alert_log
)
WHERE earlier IS DISTINCT FROM alert
"""

ALERT_REPLACEMENT_AUDIT = f"""{WITH_RELATIONS},
pairs AS (
    SELECT vehicle_id, alert_type AS old_type, lead(alert_type) OVER log AS new_type,
        epoch_us(lead(arrived_at) OVER log) - epoch_us(arrived_at) AS visible_us
    FROM logged
    WINDOW log AS (PARTITION BY vehicle_id ORDER BY log_seq)
)
SELECT old_type, new_type, count(*) AS replacements,
    count(*) FILTER (visible_us <= 1e6) AS within_second,
    count(*) FILTER (visible_us <= 60e6) AS within_minute,
    count(DISTINCT vehicle_id) AS vehicles
FROM pairs
WHERE old_type IS NOT NULL AND new_type IS NOT NULL
GROUP BY ALL
"""

ALERT_BRAND_ROLLUP = f"""{WITH_DISTINCT_ALERTS}
SELECT (3 - bit_count(grouping(vehicle_brand, alert_type, alert_date)))::INT AS depth,
    vehicle_brand, alert_type, alert_date, count(*) AS alerts,
    count(DISTINCT vehicle_id) AS vehicles
FROM distinct_alerts LEFT JOIN vehicle_description USING (vehicle_id)
GROUP BY ROLLUP (vehicle_brand, alert_type, alert_date)
HAVING count(*) > 0
"""

TOP_ALERTING_DRIVERS = f"""{WITH_DISTINCT_ALERTS},
weekly AS (
    SELECT date_trunc('week', alert_date)::DATE AS week_start, alert_type, driver_name,
        count(*) AS alerts, count(DISTINCT vehicle_id) AS vehicles, max(alert_value) AS max_value
    FROM distinct_alerts JOIN vehicle_description USING (vehicle_id)
    GROUP BY ALL
)
SELECT week_start, alert_type,
    (row_number() OVER (PARTITION BY week_start, alert_type ORDER BY alerts DESC, driver_name))::INT
        AS place,
    driver_name, alerts, vehicles, max_value
FROM weekly
QUALIFY place <= 10
"""
