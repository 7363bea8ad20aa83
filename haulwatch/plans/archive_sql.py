"""DuckDB reference query for the archive job."""

LOCATION_ARCHIVE_RETENTION = """
SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS expired_rows, min(log_seq) FILTER (kept) AS first_kept_seq
FROM (
    SELECT *, arrived_at >= max(arrived_at) OVER () - INTERVAL 168 HOUR AS kept
    FROM vehicle_location
)
GROUP BY ALL
"""
