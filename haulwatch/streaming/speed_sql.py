"""DuckDB reference queries for the speed streams after all input is processed."""

from haulwatch.relations_sql import WITH_RELATIONS, haversine

VEHICLE_SPEED_STREAM = f"""{WITH_RELATIONS},
on_time AS (SELECT * FROM fixes QUALIFY ts >= max(ts) OVER (ORDER BY log_seq) - 1000)
SELECT *,
    if(prev_ts IS NULL, 0, {haversine("prev_latitude", "prev_longitude", "latitude", "longitude")}
        / nullif(ts // 1000 - prev_ts // 1000, 0) * 3600) AS speed_kmh
FROM (
    SELECT log_seq, vehicle_id, lat AS latitude, lon AS longitude,
        lag(lat) OVER track AS prev_latitude, lag(lon) OVER track AS prev_longitude,
        ts, lag(ts) OVER track AS prev_ts
    FROM on_time
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts, log_seq)
)
"""

SPEED_LATE_REPAIR = f"""{WITH_RELATIONS},
dated AS (SELECT *, timezone('UTC', arrived_at)::DATE AS arrival_date FROM fixes),
as_loaded AS (
    SELECT log_seq, lag({{'log_seq': log_seq, 'ts': ts, 'lat': lat, 'lon': lon}})
        OVER (PARTITION BY load_date, vehicle_id ORDER BY ts, log_seq) AS known
    FROM dated
    JOIN (SELECT DISTINCT arrival_date AS load_date FROM dated) ON arrival_date <= load_date
    QUALIFY arrival_date = load_date
)
SELECT log_seq, vehicle_id, ts, known.log_seq AS old_prev_seq, prev_seq AS new_prev_seq,
    if(known IS NULL, 0, {haversine("known.lat", "known.lon", "lat", "lon")}
        / nullif(ts // 1000 - known.ts // 1000, 0) * 3600) AS old_speed_kmh,
    speed_kmh AS new_speed_kmh
FROM moves JOIN as_loaded USING (log_seq)
WHERE old_prev_seq IS DISTINCT FROM new_prev_seq
"""
