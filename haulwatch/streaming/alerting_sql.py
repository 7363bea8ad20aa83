"""DuckDB reference queries for the output of the alerting streams once they have caught up."""

from haulwatch.relations_sql import WITH_RELATIONS

TELEMETRY_ALERTING_JOB = f"""{WITH_RELATIONS}
SELECT * FROM newest_raised LEFT JOIN vehicle_description USING (vehicle_id)
"""

ALERT_DETECTION_STREAM = f"""{WITH_RELATIONS}
SELECT * FROM raised
"""

SENSOR_ALERTS_STREAM = f"""{WITH_RELATIONS}
SELECT * FROM raised LEFT JOIN vehicle_description USING (vehicle_id)
WHERE alert_type <> 'EXCESSIVE_SPEED'
"""
