"""DuckDB reference queries for the track reporting jobs."""

from haulwatch.relations_sql import WITH_RELATIONS, haversine

TRIP_SUMMARY = f"""{WITH_RELATIONS},
numbered AS (
    SELECT *, count(*) FILTER (coalesce(elapsed_ms > 600000, true))
        OVER (PARTITION BY vehicle_id ORDER BY ts, log_seq) AS trip
    FROM moves
)
SELECT vehicle_id, trip::INT AS trip_no, min(ts) AS start_ts,
    first(lat ORDER BY ts, log_seq) AS start_lat, first(lon ORDER BY ts, log_seq) AS start_lon,
    max(ts) AS end_ts,
    last(lat ORDER BY ts, log_seq) AS end_lat, last(lon ORDER BY ts, log_seq) AS end_lon,
    count(*) AS fixes, coalesce(sum(km) FILTER (driven), 0) AS km
FROM numbered
GROUP BY vehicle_id, trip
"""

VEHICLE_DAILY_USAGE = f"""{WITH_RELATIONS}
SELECT *, sum(km) OVER (PARTITION BY vehicle_id ORDER BY usage_date) AS total_km
FROM (
    SELECT vehicle_id, epoch_ms(ts)::DATE AS usage_date, sum(km) AS km,
        sum(if(km >= elapsed_ms / 720000, elapsed_ms, 0))::BIGINT AS moving_ms,
        sum(if(km >= elapsed_ms / 720000, 0, elapsed_ms))::BIGINT AS idle_ms
    FROM moves WHERE driven GROUP BY ALL
)
"""

SPEEDING_EPISODES = f"""{WITH_RELATIONS},
flagged AS (
    SELECT *, (lag(speed_kmh) OVER track > 120 AND ts - lag(ts) OVER track <= 600000) AS goes_on
    FROM moves
    WHERE speed_kmh IS NOT NULL
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY vehicle_id ORDER BY ts)
        AS episode
    FROM flagged
    WHERE speed_kmh > 120
)
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS fixes,
    max(speed_kmh) AS peak_kmh
FROM numbered
GROUP BY vehicle_id, episode
"""

GPS_SPIKES = f"""{WITH_RELATIONS}
SELECT here.log_seq, here.vehicle_id, here.ts, here.lat, here.lon, here.km AS jump_km
FROM moves here JOIN moves onward ON onward.prev_seq = here.log_seq
WHERE here.km > 0.1 + here.elapsed_ms / 14400
    AND onward.km > 0.1 + onward.elapsed_ms / 14400
    AND {haversine("here.prev_lat", "here.prev_lon", "onward.lat", "onward.lon")}
        <= 0.1 + (onward.ts - here.prev_ts) / 14400
"""

TRACK_RESAMPLE = f"""{WITH_RELATIONS},
kept AS (SELECT * FROM fixes QUALIFY log_seq = max(log_seq) OVER (PARTITION BY vehicle_id, ts)),
spans AS (
    SELECT *, lead(ts) OVER track AS next_ts, lead(lat) OVER track AS next_lat,
        lead(lon) OVER track AS next_lon
    FROM kept
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts)
    QUALIFY next_ts - ts <= 600000
)
SELECT vehicle_id, ts AS minute_ts, lat, lon, false AS interpolated FROM kept WHERE ts % 60000 = 0
UNION ALL
SELECT vehicle_id, minute_ts, lat + (next_lat - lat) * (minute_ts - ts) / (next_ts - ts),
    lon + (next_lon - lon) * (minute_ts - ts) / (next_ts - ts), true
FROM (SELECT *, unnest(range((ts // 60000 + 1) * 60000, next_ts, 60000)) AS minute_ts FROM spans)
"""
