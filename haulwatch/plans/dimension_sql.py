"""DuckDB reference queries for the vehicle dimension jobs."""

from haulwatch.relations_sql import WITH_RELATIONS

VEHICLE_DIMENSION_SEED = """
WITH ids(i) AS (
    FROM range(150)
    UNION SELECT vehicle_id FROM vehicle_location
    UNION SELECT vehicle_id FROM vehicle_info
)
SELECT i AS vehicle_id, 'Brand ' || (i % 5 + 1) AS vehicle_brand,
    'Driver ' || (i % 100 + 1) AS driver_name,
    printf('%c%c%s%c', 65 + i % 26, 65 + i // 26 % 26, printf('%06d', i)[:6], 65 + i // 10 % 26)
        AS license_plate
FROM ids
WHERE i >= 0
"""

VEHICLE_DIMENSION_LOAD = f"""{WITH_RELATIONS}
SELECT *, NULL::BIGINT AS request_id FROM vehicle_description
UNION ALL
SELECT vehicle_id, vehicle_brand, driver_name, license_plate, request_id
FROM requests ANTI JOIN vehicle_description USING (vehicle_id)
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY requested_at, request_id) = 1
"""

DIMENSION_UPSERT = f"""{WITH_RELATIONS},
changed AS (
    SELECT vehicle_id, vehicle_brand, driver_name, license_plate
    FROM requests
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY requested_at DESC, request_id DESC) = 1
    EXCEPT FROM vehicle_description
)
SELECT *, if(vehicle_id IN (SELECT vehicle_id FROM vehicle_description), 'updated', 'inserted')
    AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM vehicle_description ANTI JOIN changed USING (vehicle_id)
"""

DIMENSION_VALIDATE = """
WITH checks AS (
    SELECT request_id, vehicle_id,
        vehicle_id IS NULL AS null_vehicle_id,
        vehicle_brand IS NULL AS null_vehicle_brand,
        driver_name IS NULL AS null_driver_name,
        license_plate IS NULL AS null_license_plate,
        vehicle_id IN (SELECT vehicle_id FROM vehicle_description) AS key_exists,
        count(vehicle_id) OVER (PARTITION BY vehicle_id) > 1 AS key_repeated,
        NOT regexp_full_match(license_plate, '[A-Z]{2}[0-9]{6}[A-Z]') AS bad_plate
    FROM (SELECT DISTINCT * FROM vehicle_requests)
)
SELECT request_id, rule, vehicle_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (request_id, vehicle_id)) INTO NAME rule VALUE broken)
WHERE broken
"""

DIMENSION_HISTORY = f"""{WITH_RELATIONS},
states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM vehicle_description
    UNION ALL
    SELECT vehicle_id, vehicle_brand, driver_name, license_plate, timezone('UTC', requested_at)
    FROM requests
    QUALIFY request_id = max(request_id) OVER (PARTITION BY vehicle_id, requested_at)
),
changes AS (
    SELECT * FROM states
    QUALIFY [vehicle_brand, driver_name, license_plate] IS DISTINCT FROM
        lag([vehicle_brand, driver_name, license_plate])
            OVER (PARTITION BY vehicle_id ORDER BY valid_from NULLS FIRST)
)
SELECT vehicle_id, (row_number() OVER life)::INT AS version_no, vehicle_brand, driver_name,
    license_plate, valid_from, lead(valid_from) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY vehicle_id ORDER BY valid_from NULLS FIRST)
"""

ALERTS_ENRICHED_AS_OF = f"""{WITH_RELATIONS}
SELECT log_seq, a.vehicle_id, alert_type, alert_value, ts,
    coalesce(r.vehicle_brand, d.vehicle_brand) AS vehicle_brand,
    coalesce(r.driver_name, d.driver_name) AS driver_name,
    coalesce(r.license_plate, d.license_plate) AS license_plate,
    request_id
FROM (FROM logged WHERE ts >= 0 AND ts < 4e12) a
LEFT JOIN requests r ON r.vehicle_id = a.vehicle_id AND epoch_us(requested_at) <= ts * 1000
LEFT JOIN vehicle_description d ON d.vehicle_id = a.vehicle_id
QUALIFY row_number() OVER (PARTITION BY log_seq ORDER BY requested_at DESC, request_id DESC) = 1
"""

DIMENSION_RANGE_SNAPSHOT = """
SELECT vehicle_id,
    (5 * (vehicle_id::HUGEINT - min(vehicle_id) OVER ())
        // (max(vehicle_id::HUGEINT) OVER () - min(vehicle_id) OVER () + 1))::INT AS range_no,
    vehicle_brand, driver_name, license_plate
FROM vehicle_description
"""

DIMENSION_SPELLING_VARIANTS = r"""
WITH spellings AS (
    SELECT attribute, spelling, count(*) AS vehicles
    FROM (
        UNPIVOT vehicle_description ON vehicle_brand, driver_name
        INTO NAME attribute VALUE spelling
    )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER same_name AS usual_spelling,
    first(vehicles) OVER same_name AS usual_vehicles
FROM spellings
WINDOW same_name AS (
    PARTITION BY attribute,
        lower(nfc_normalize(trim(regexp_replace(spelling, '[\s\p{Z}]+', ' ', 'g'))))
    ORDER BY vehicles DESC, spelling)
QUALIFY spelling <> usual_spelling
"""
