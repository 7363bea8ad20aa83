"""DuckDB reference queries for the feed quality reports."""

from haulwatch.relations_sql import WITH_RELATIONS

FEED_HEALTH_DAILY = f"""{WITH_RELATIONS},
messages AS (
    SELECT 'vehicle_location' AS feed, log_seq, arrived_at FROM vehicle_location
    UNION ALL SELECT 'vehicle_info', log_seq, arrived_at FROM vehicle_info
),
valid AS (
    SELECT 'vehicle_location' AS feed, log_seq, vehicle_id, ts, lat AS x, lon AS y FROM fixes
    UNION ALL
    SELECT 'vehicle_info', log_seq, vehicle_id, ts, engine_temperature, average_rpm FROM readings
),
judged AS (
    SELECT feed, log_seq, vehicle_id,
        log_seq > min(log_seq) OVER (PARTITION BY feed, vehicle_id, ts, x, y) AS is_resent,
        ts < max(ts) OVER (PARTITION BY feed, vehicle_id ORDER BY log_seq) AS is_overtaken
    FROM valid
)
SELECT feed, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS messages,
    count(*) FILTER (vehicle_id IS NULL) AS invalid, count(*) FILTER (is_resent) AS resent,
    count(*) FILTER (is_overtaken) AS out_of_order, count(DISTINCT vehicle_id) AS vehicles
FROM messages LEFT JOIN judged USING (feed, log_seq)
GROUP BY ALL
"""

WATERMARK_DELAY_SWEEP = f"""{WITH_RELATIONS},
delays AS (SELECT unnest([1000, 5000, 60000, 3600000, 7200000, 86400000])::BIGINT AS delay_ms),
trailing_by AS (SELECT vehicle_id, max(ts) OVER (ORDER BY log_seq) - ts AS lateness FROM fixes)
SELECT delay_ms, count(lateness) AS fixes, count(*) FILTER (lateness > delay_ms) AS late_fixes,
    count(DISTINCT vehicle_id) FILTER (lateness > delay_ms) AS vehicles_hit,
    count(DISTINCT vehicle_id) - count(DISTINCT vehicle_id) FILTER (lateness <= delay_ms)
        AS vehicles_lost
FROM delays LEFT JOIN trailing_by ON true
GROUP BY ALL
"""

SENSOR_RANGE_CHECK = """
SELECT log_seq, i.vehicle_id, engine_temperature, average_rpm, ts,
    d.vehicle_id IS NULL AS bad_vehicle,
    (engine_temperature >= 80 AND engine_temperature < 250) IS NOT TRUE AS bad_temperature,
    (average_rpm >= 1500 AND average_rpm < 9000) IS NOT TRUE AS bad_rpm,
    (ts >= 0 AND ts < 4e12) IS NOT TRUE AS bad_ts
FROM vehicle_info i LEFT JOIN vehicle_description d ON i.vehicle_id = d.vehicle_id
WHERE bad_vehicle OR bad_temperature OR bad_rpm OR bad_ts
"""

FLEET_COVERAGE = """
WITH positions AS (
    SELECT vehicle_id, count(*) AS n, max(arrived_at) AS heard FROM vehicle_location GROUP BY ALL
),
engines AS (
    SELECT vehicle_id, count(*) AS n, max(arrived_at) AS heard FROM vehicle_info GROUP BY ALL
)
SELECT vehicle_id, driver_name IS NOT NULL AS described,
    coalesce(positions.n, 0) AS position_rows, coalesce(engines.n, 0) AS engine_rows,
    timezone('UTC', greatest(positions.heard, engines.heard)) AS last_heard,
    CASE
        WHEN NOT described THEN 'undescribed'
        WHEN position_rows + engine_rows = 0 THEN 'silent'
        WHEN position_rows * engine_rows = 0 THEN 'partial'
        ELSE 'ok'
    END AS status
FROM vehicle_description FULL JOIN positions USING (vehicle_id) FULL JOIN engines USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
"""

CHATTY_VEHICLES_APPROX = """
SELECT *, (sum(messages) OVER (PARTITION BY arrival_date))::BIGINT AS day_messages
FROM (
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, vehicle_id, count(*) AS messages
    FROM vehicle_location WHERE vehicle_id IS NOT NULL GROUP BY ALL
)
QUALIFY messages * 100 >= day_messages
"""

CLOCK_OFFSETS = f"""{WITH_RELATIONS},
delays AS (
    SELECT vehicle_id, floor((epoch_us(arrived_at) // 1000 - ts) / 60000 + 0.5)::BIGINT AS delay,
        count(*) AS n
    FROM (FROM fixes UNION ALL BY NAME FROM readings)
    GROUP BY ALL
)
SELECT vehicle_id, (sum(n) OVER (PARTITION BY vehicle_id))::BIGINT AS messages,
    delay AS behind_min, n AS agreeing_messages,
    CASE WHEN delay > 1 THEN 'behind' WHEN delay < -1 THEN 'ahead' ELSE 'ok' END AS status
FROM delays
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY n DESC, delay) = 1
"""

STUCK_SENSORS = f"""{WITH_RELATIONS},
compared AS (
    SELECT *, engine_temperature = lag(engine_temperature) OVER track
        AND ts - lag(ts) OVER track <= 600000 AS repeats
    FROM readings
    WHERE engine_temperature IS NOT NULL
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY ts, log_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (repeats IS NOT TRUE)
        OVER (PARTITION BY vehicle_id ORDER BY ts, log_seq) AS run_no
    FROM compared
)
SELECT vehicle_id, engine_temperature, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS readings, min(average_rpm) AS min_rpm, max(average_rpm) AS max_rpm
FROM numbered
GROUP BY vehicle_id, run_no, engine_temperature
HAVING count(*) >= 10 AND end_ts - start_ts >= 600000 AND min_rpm < max_rpm
"""
