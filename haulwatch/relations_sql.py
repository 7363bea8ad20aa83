"""CTEs shared by the jobs' DuckDB reference queries.

They favour clarity over scalability, using plain window functions and all-pairs joins.
"""


def haversine(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    """Return a SQL expression for the great-circle distance in km between two points."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat}))
        * pow(sin(radians({to_lon} - {from_lon}) / 2), 2)))))"""


WITH_RELATIONS = f"""
WITH RECURSIVE
fixes AS (
    SELECT log_seq, vehicle_id, ts, location.lat AS lat, location.lon AS lon, arrived_at
    FROM vehicle_location
    WHERE vehicle_id IS NOT NULL AND ts >= 0 AND ts < 4e12
        AND location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180
),
readings AS (
    SELECT * FROM vehicle_info WHERE vehicle_id IS NOT NULL AND ts >= 0 AND ts < 4e12
),
moves AS (
    SELECT *,
        ts - prev_ts AS elapsed_ms,
        CASE WHEN prev_ts IS NOT NULL THEN {haversine("prev_lat", "prev_lon", "lat", "lon")} END
            AS km,
        km / nullif(ts // 1000 - prev_ts // 1000, 0) * 3600 AS speed_kmh,
        elapsed_ms <= 600000 AND km <= 0.1 + elapsed_ms / 14400 AS driven
    FROM (
        SELECT *, lag(log_seq) OVER track AS prev_seq, lag(ts) OVER track AS prev_ts,
            lag(lat) OVER track AS prev_lat, lag(lon) OVER track AS prev_lon
        FROM fixes
        WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts, log_seq)
    )
),
measures AS (
    SELECT log_seq, vehicle_id, ts, 'EXCESSIVE_SPEED' AS alert_type, speed_kmh AS measure,
        120 AS alert_limit
    FROM moves
    UNION ALL
    SELECT log_seq, vehicle_id, ts, 'ENGINE_OVERHEAT', engine_temperature, 210 FROM readings
    UNION ALL
    SELECT log_seq, vehicle_id, ts, 'EXCESSIVE_RPM', average_rpm, 7500 FROM readings
),
raised AS (
    SELECT log_seq, vehicle_id, alert_type, trunc(measure)::INT AS alert_value, ts
    FROM measures
    WHERE measure > alert_limit
),
newest_raised AS (
    SELECT vehicle_id, alert_type, alert_value, ts
    FROM raised
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY ts DESC, alert_type DESC, alert_value DESC) = 1
),
logged AS (
    SELECT log_seq, vehicle_id, alert IS NULL AS deleted, alert.alert_type AS alert_type,
        alert.alert_value AS alert_value, alert.ts AS ts, arrived_at
    FROM alert_log
),
last_logged AS (
    SELECT * FROM logged QUALIFY log_seq = max(log_seq) OVER (PARTITION BY vehicle_id)
),
requests AS (
    SELECT DISTINCT * FROM vehicle_requests
    WHERE vehicle_id IS NOT NULL AND vehicle_brand IS NOT NULL AND driver_name IS NOT NULL
        AND license_plate IS NOT NULL
)"""
