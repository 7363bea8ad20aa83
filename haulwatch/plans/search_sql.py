"""DuckDB reference queries for the search index batch jobs."""

from haulwatch.relations_sql import WITH_RELATIONS

WITH_VALIDATED_MESSAGES = """
WITH parsed AS (
    SELECT DISTINCT log_seq, topic, payload, if(json_valid(payload), payload, 'null') AS document
    FROM index_messages
    WHERE topic IN ('vehicle-location', 'vehicle-alerts-enriched')
),
vetted AS (
    SELECT *,
        if(json_type(document, '$.ts') LIKE '%INT', try_cast(document ->> '$.ts' AS BIGINT), NULL)
            AS ts,
        if(json_type(document, '$.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(document ->> '$.location.lat' AS DOUBLE), NULL) AS lat,
        if(json_type(document, '$.location.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(document ->> '$.location.lon' AS DOUBLE), NULL) AS lon,
        CASE
            WHEN payload IS NULL THEN 'null_payload'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.ts') <> 'NULL' AND (ts >= 0 AND ts < 4e12) IS NOT TRUE
                THEN 'bad_ts'
            WHEN topic = 'vehicle-location' AND json_type(document, '$.location') <> 'NULL'
                AND (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'bad_location'
            ELSE 'indexed'
        END AS outcome
    FROM parsed
)"""

LOCATION_DOCUMENTS = """
SELECT log_seq, vehicle_id::VARCHAR AS vehicle_id, epoch_ms(ts) AS ts, location.lat, location.lon
FROM vehicle_location
WHERE (ts IS NULL OR ts >= 0 AND ts < 4e12)
    AND (location IS NULL OR abs(location.lat) <= 90 AND abs(location.lon) <= 180)
"""

ALERT_DOCUMENTS = f"""{WITH_RELATIONS}
SELECT log_seq, vehicle_id, alert_type, alert_value, epoch_ms(ts) AS ts,
    vehicle_brand, driver_name, license_plate
FROM logged LEFT JOIN vehicle_description USING (vehicle_id)
WHERE NOT deleted AND (ts IS NULL OR ts >= 0 AND ts < 4e12)
"""

INDEX_REJECTS = f"""{WITH_VALIDATED_MESSAGES}
SELECT topic, outcome, count(*) AS messages, min(log_seq) AS first_seq, max(log_seq) AS last_seq
FROM vetted
GROUP BY ALL
"""
