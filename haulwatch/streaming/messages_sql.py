"""DuckDB reference query for the search index export after all input is processed."""

from haulwatch.plans.search_sql import WITH_VALIDATED_MESSAGES

SEARCH_INDEX_EXPORT = f"""{WITH_VALIDATED_MESSAGES}
SELECT log_seq, topic AS index_name,
    if(json_type(document, '$.vehicle_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT'),
        document ->> '$.vehicle_id', NULL) AS vehicle_id,
    epoch_ms(ts) AS event_time,
    if(topic = 'vehicle-location', lat, NULL) AS lat,
    if(topic = 'vehicle-location', lon, NULL) AS lon
FROM vetted
WHERE outcome = 'indexed'
"""
