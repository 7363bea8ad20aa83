"""DuckDB reference queries for the map reports."""

from haulwatch.plans.tracks_sql import TRIP_SUMMARY
from haulwatch.relations_sql import WITH_RELATIONS

POSITION_HEATMAP = f"""{WITH_RELATIONS},
projected AS (
    SELECT *, unnest([4, 8, 12]) AS zoom, (lon + 180) / 360 AS x,
        (1 - asinh(tan(radians(least(greatest(lat, -85.06), 85.06)))) / pi()) / 2 AS y
    FROM fixes
)
SELECT zoom,
    least(greatest(floor(x * 2 ** zoom), 0), 2 ** zoom - 1)::INT AS tile_x,
    least(greatest(floor(y * 2 ** zoom), 0), 2 ** zoom - 1)::INT AS tile_y,
    count(*) AS fixes, count(DISTINCT vehicle_id) AS vehicles, max(ts) AS last_ts
FROM projected
GROUP BY ALL
"""

SPEEDING_ZONES = f"""{WITH_RELATIONS},
hot AS (
    SELECT floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon, count(*) AS alerts
    FROM moves WHERE speed_kmh > 120
    GROUP BY ALL HAVING count(DISTINCT vehicle_id) >= 2
),
touching AS (
    SELECT [a.cell_lat, a.cell_lon] AS cell, [b.cell_lat, b.cell_lon] AS neighbour
    FROM hot a JOIN hot b ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1
        AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1
),
linked AS (
    SELECT cell_lat, cell_lon, alerts, [cell_lat, cell_lon] AS cell FROM hot
    UNION
    SELECT cell_lat, cell_lon, alerts, neighbour FROM linked JOIN touching USING (cell)
)
SELECT cell_lat, cell_lon, alerts, min(cell)[1] AS zone_lat, min(cell)[2] AS zone_lon,
    count(*) AS zone_cells
FROM linked
GROUP BY cell_lat, cell_lon, alerts
"""

TRIP_FLOWS = f"""
SELECT floor(start_lat * 2) / 2 AS start_lat, floor(start_lon * 2) / 2 AS start_lon,
    floor(end_lat * 2) / 2 AS end_lat, floor(end_lon * 2) / 2 AS end_lon,
    count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(km) AS mean_km,
    avg((end_ts - start_ts) / 60000) AS mean_minutes
FROM ({TRIP_SUMMARY})
WHERE km >= 1
GROUP BY ALL
"""
