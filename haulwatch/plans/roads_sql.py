"""DuckDB reference queries for the road network jobs."""

from haulwatch.relations_sql import WITH_RELATIONS, haversine

WITH_ROADS = f"""{WITH_RELATIONS},
road_points AS (
    SELECT road, km, lat, lon,
        (row_number() OVER (PARTITION BY road ORDER BY km, position))::INT AS point_no
    FROM (
        SELECT road, position, coalesce(point.km, 0) AS km, point.lat AS lat, point.lon AS lon
        FROM (
            SELECT road, unnest(points) AS point, generate_subscripts(points, 1) AS position
            FROM road_routes
        )
    )
    WHERE isfinite(km) AND abs(lat) <= 90 AND abs(lon) <= 180
),
nearest AS (
    SELECT log_seq, road, km AS road_km,
        {haversine("f.lat", "f.lon", "p.lat", "p.lon")} AS distance_km
    FROM fixes f JOIN road_points p ON p.lat BETWEEN f.lat - 0.01 AND f.lat + 0.01
    WHERE distance_km <= 1
    QUALIFY row_number() OVER (PARTITION BY log_seq ORDER BY distance_km, road, km) = 1
)"""

ROUTE_SEGMENTS = f"""{WITH_ROADS}
SELECT a.road, a.point_no AS segment_no, a.km AS from_km, b.km AS to_km,
    abs(b.km - a.km) AS dist_km, {haversine("a.lat", "a.lon", "b.lat", "b.lon")} AS direct_km
FROM road_points a JOIN road_points b ON a.road = b.road AND b.point_no = a.point_no + 1
"""

ROUTE_ETA = f"""{WITH_ROADS}
SELECT road, point_no, speed_kmh, km,
    coalesce(km - lag(km) OVER (drive ORDER BY point_no), 0) / speed_kmh * 3600 AS segment_s,
    (km - min(km) OVER drive) / speed_kmh * 3600 AS eta_s,
    (max(km) OVER drive - km) / speed_kmh * 3600 AS return_eta_s
FROM (SELECT *, unnest([75, 110, 145]) AS speed_kmh FROM road_points)
WINDOW drive AS (PARTITION BY road, speed_kmh)
QUALIFY count(*) OVER drive >= 2
"""

FIX_ROAD_MATCHING = f"""{WITH_ROADS}
SELECT log_seq, vehicle_id, road, road_km AS km, distance_km
FROM fixes LEFT JOIN nearest USING (log_seq)
"""

ROAD_SPEED_PROFILE = f"""{WITH_ROADS}
SELECT road, floor(road_km / 10)::BIGINT AS section_no, count(*) AS fixes,
    count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (speed_kmh > 120) AS speeding,
    median(speed_kmh) AS median_kmh
FROM moves JOIN nearest USING (log_seq)
WHERE speed_kmh IS NOT NULL
GROUP BY ALL
"""

VEHICLE_ROAD_ETA = f"""{WITH_ROADS},
last_fixes AS (
    SELECT log_seq, vehicle_id, ts, least(greatest(coalesce(speed_kmh, 110), 75), 145) AS speed_kmh
    FROM moves
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, log_seq DESC) = 1
),
road_ends AS (SELECT road, min(km) AS first_km, max(km) AS last_km FROM road_points GROUP BY ALL)
SELECT vehicle_id, ts, road, road_km AS km, speed_kmh,
    (road_km - first_km) / speed_kmh * 3600 AS to_start_s,
    (last_km - road_km) / speed_kmh * 3600 AS to_end_s
FROM last_fixes JOIN nearest USING (log_seq) JOIN road_ends USING (road)
"""

ROAD_NETWORK_ISLANDS = f"""{WITH_ROADS},
meeting AS (
    SELECT DISTINCT a.road, b.road AS other FROM road_points a JOIN road_points b USING (lat, lon)
),
linked AS (
    FROM meeting
    UNION
    SELECT linked.road, meeting.other FROM linked JOIN meeting ON meeting.road = linked.other
)
SELECT road, min(other) AS island, count(*) AS island_roads FROM linked GROUP BY road
"""
