"""DuckDB reference query for the feed traffic stream after all input is processed."""

from haulwatch.relations_sql import WITH_RELATIONS

FEED_TRAFFIC_STREAM = f"""{WITH_RELATIONS},
messages AS (
    SELECT 'vehicle_location' AS feed, epoch_us(sent.arrived_at) // 1000 AS arrival, fixes.ts
    FROM vehicle_location sent LEFT JOIN fixes USING (log_seq)
    UNION ALL
    SELECT 'vehicle_info', epoch_us(sent.arrived_at) // 1000, readings.ts
    FROM vehicle_info sent LEFT JOIN readings USING (log_seq)
)
SELECT feed, epoch_ms(arrival // 300000 * 300000) AS window_start, count(*) AS messages,
    count(*) FILTER (ts IS NULL) AS invalid, count(*) FILTER (arrival - ts > 60000) AS stale
FROM messages
GROUP BY ALL
"""
