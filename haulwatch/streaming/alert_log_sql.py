"""DuckDB reference queries for the output of the alert log consumers once they have caught up."""

from haulwatch.relations_sql import WITH_RELATIONS

ALERT_ENRICHMENT_STREAM = f"""{WITH_RELATIONS}
SELECT vehicle_id, alert_type, alert_value, ts,
    epoch_ms(if(ts >= 0 AND ts < 4e12, ts, NULL)) AS event_time,
    vehicle_brand, driver_name, license_plate
FROM last_logged LEFT JOIN vehicle_description USING (vehicle_id)
WHERE NOT deleted
"""

CURRENT_ALERT_COUNTS_STREAM = f"""{WITH_RELATIONS}
SELECT alert_type, vehicle_brand, count(*) AS vehicles, max(alert_value) AS max_value
FROM last_logged LEFT JOIN vehicle_description USING (vehicle_id)
WHERE NOT deleted
GROUP BY ALL
"""

ALERT_WINDOW_COUNTS_STREAM = f"""{WITH_RELATIONS},
on_time AS (
    SELECT * FROM logged
    WHERE alert_type IS NOT NULL AND ts >= 0 AND ts < 4e12
    QUALIFY ts >= max(ts) OVER (ORDER BY log_seq) - 5000
)
SELECT window_start, alert_type, vehicle_brand, count(*) AS alerts, max(alert_value) AS max_value
FROM (SELECT *, (ts // 300000 - unnest([0, 1, 2])) * 300000 AS window_start FROM on_time)
LEFT JOIN vehicle_description USING (vehicle_id)
GROUP BY ALL
"""
