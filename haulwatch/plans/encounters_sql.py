"""DuckDB reference queries for the vehicle proximity reports."""

from haulwatch.relations_sql import WITH_RELATIONS, haversine

WITH_DISTANCES = f"""{WITH_RELATIONS},
places AS (
    SELECT vehicle_id, ts // 60000 * 60000 AS minute_ts, lat, lon
    FROM fixes
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, minute_ts ORDER BY ts, log_seq) = 1
),
distances AS (
    SELECT minute_ts, a.vehicle_id, b.vehicle_id AS other_id,
        {haversine("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km
    FROM places a JOIN places b USING (minute_ts)
    WHERE a.vehicle_id <> b.vehicle_id
)"""

VEHICLE_ENCOUNTERS = f"""{WITH_DISTANCES}
SELECT vehicle_id AS vehicle_a, other_id AS vehicle_b, count(*) AS shared_minutes,
    min(minute_ts) AS first_minute_ts, max(minute_ts) AS last_minute_ts
FROM distances
WHERE vehicle_id < other_id AND distance_km <= 0.3
GROUP BY ALL
"""

CONVOY_GROUPS = f"""{WITH_DISTANCES},
partners AS (
    SELECT vehicle_id, other_id FROM distances WHERE distance_km <= 0.3
    GROUP BY ALL HAVING count(*) >= 5
),
linked AS (
    SELECT vehicle_id, other_id AS member FROM partners
    UNION
    SELECT linked.vehicle_id, other_id FROM linked JOIN partners ON partners.vehicle_id = member
)
SELECT vehicle_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM partners WHERE vehicle_id = linked.vehicle_id) AS partners
FROM linked
GROUP BY vehicle_id
"""

OVERHEAT_NEAREST_VEHICLES = f"""{WITH_DISTANCES}
SELECT log_seq,
    (row_number() OVER (PARTITION BY log_seq ORDER BY distance_km, other_id))::INT AS helper_no,
    r.vehicle_id, other_id AS helper_id, distance_km
FROM readings r JOIN distances d ON d.vehicle_id = r.vehicle_id AND minute_ts = ts // 60000 * 60000
WHERE engine_temperature > 210 AND distance_km <= 50
QUALIFY helper_no <= 3
"""
