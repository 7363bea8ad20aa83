"""DuckDB reference query for the SQL script job."""

from haulwatch.relations_sql import WITH_RELATIONS

SQL_SCRIPT_JOB = f"""{WITH_RELATIONS}
SELECT vehicle_id, alert_type, vehicle_brand, count(*) AS alerts, max(alert_value) AS max_value,
    max(ts) AS last_ts
FROM raised LEFT JOIN vehicle_description USING (vehicle_id)
GROUP BY ALL
"""
