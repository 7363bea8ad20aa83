"""DuckDB reference queries for the engine statistics."""

from haulwatch.relations_sql import WITH_RELATIONS

WITH_VALID_READINGS = """
WITH sound AS (
    SELECT * FROM vehicle_info
    WHERE vehicle_id IS NOT NULL AND engine_temperature BETWEEN 80 AND 249
        AND average_rpm BETWEEN 1500 AND 8999
)"""

ENGINE_ROLLING_STATS = f"""{WITH_RELATIONS}
SELECT log_seq, vehicle_id, ts, count(*) OVER recent AS readings,
    avg(engine_temperature) OVER recent AS mean_temperature,
    max(engine_temperature) OVER recent AS max_temperature,
    avg(average_rpm) OVER recent AS mean_rpm
FROM readings
WINDOW recent AS (PARTITION BY vehicle_id ORDER BY ts RANGE 600000 PRECEDING)
"""

ENGINE_TEMPERATURE_FIT = f"""{WITH_VALID_READINGS},
branded AS (FROM sound JOIN vehicle_description USING (vehicle_id)),
fits AS (
    SELECT vehicle_brand,
        if(min(average_rpm) = max(average_rpm), 0, regr_slope(engine_temperature, average_rpm))
            AS slope,
        avg(engine_temperature) - slope * avg(average_rpm) AS intercept
    FROM branded
    GROUP BY vehicle_brand
)
SELECT vehicle_id, vehicle_brand, slope, intercept, count(*) AS readings,
    avg(engine_temperature) AS mean_temperature,
    intercept + slope * avg(average_rpm) AS expected_temperature
FROM branded JOIN fits USING (vehicle_brand)
GROUP BY vehicle_id, vehicle_brand, slope, intercept
"""

ENGINE_ANOMALY_SCORES = f"""{WITH_VALID_READINGS},
centred AS (
    SELECT *, count(*) OVER own AS n,
        engine_temperature - avg(engine_temperature) OVER own AS t,
        average_rpm - avg(average_rpm) OVER own AS r,
        var_samp(engine_temperature) OVER own AS tt, var_samp(average_rpm) OVER own AS rr,
        covar_samp(engine_temperature, average_rpm) OVER own AS tr
    FROM sound
    WINDOW own AS (PARTITION BY vehicle_id)
)
SELECT log_seq, vehicle_id, engine_temperature, average_rpm,
    (t * t * rr - 2 * t * r * tr + r * r * tt) / (tt * rr - tr * tr) AS score,
    engine_temperature > 210 OR average_rpm > 7500 AS over_limit
FROM centred
WHERE n >= 30 AND tt > 0 AND rr > 0 AND tr * tr / (tt * rr) < 0.999 AND score > 9.21
"""
