"""DuckDB reference query for the bundled alert rules after all input is processed."""

from haulwatch.relations_sql import WITH_RELATIONS
from haulwatch.streaming.speed_sql import VEHICLE_SPEED_STREAM

LIVE_SQL_RULES_JOB = f"""{WITH_RELATIONS},
live AS (
    SELECT * FROM raised WHERE alert_type <> 'EXCESSIVE_SPEED'
    UNION ALL
    SELECT log_seq, vehicle_id, 'EXCESSIVE_SPEED', trunc(speed_kmh)::INT, ts
    FROM ({VEHICLE_SPEED_STREAM})
    WHERE speed_kmh > 120
)
SELECT *, row_number() OVER (
    PARTITION BY vehicle_id ORDER BY ts DESC, alert_type DESC, alert_value DESC, log_seq DESC
) = 1 AS is_current
FROM live LEFT JOIN vehicle_description USING (vehicle_id)
"""
