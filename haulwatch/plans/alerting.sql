-- The alerting application as one Spark SQL script.
--
-- It takes three session options:
--   spark.haulwatch.dataDir    the folder with the input tables
--   spark.haulwatch.outputDir  the folder for the two alert tables
--   spark.haulwatch.database   the name under which they are listed in the catalog

SET haulwatch.limit.speed = 120;
SET haulwatch.limit.temperature = 210;
SET haulwatch.limit.rpm = 7500;
SET spark.sql.adaptive.skewJoin.enabled = true;

CREATE OR REPLACE TEMPORARY VIEW vehicle_location (
  log_seq BIGINT, vehicle_id BIGINT, location STRUCT<lat: DOUBLE, lon: DOUBLE>, ts BIGINT
) USING parquet OPTIONS (path '${spark.haulwatch.dataDir}/vehicle_location.parquet');

CREATE OR REPLACE TEMPORARY VIEW vehicle_info (
  log_seq BIGINT, vehicle_id BIGINT, engine_temperature INT, average_rpm INT, ts BIGINT
) USING parquet OPTIONS (path '${spark.haulwatch.dataDir}/vehicle_info.parquet');

CREATE OR REPLACE TEMPORARY VIEW vehicle_description (
  vehicle_id BIGINT, vehicle_brand STRING, driver_name STRING, license_plate STRING
) USING parquet OPTIONS (path '${spark.haulwatch.dataDir}/vehicle_description.parquet');

CREATE DATABASE IF NOT EXISTS ${spark.haulwatch.database} LOCATION '${spark.haulwatch.outputDir}';
USE ${spark.haulwatch.database};

-- Every run writes a partition of its own, and counts once it is listed in complete_runs.
DECLARE OR REPLACE VARIABLE this_run BIGINT DEFAULT unix_micros(current_timestamp());
CREATE TABLE IF NOT EXISTS complete_runs (run_id BIGINT) USING parquet LOCATION 'complete_runs';

CREATE TABLE IF NOT EXISTS alert_runs (
  log_seq BIGINT, vehicle_id BIGINT, alert_type STRING, alert_value INT, ts BIGINT, run_id BIGINT
) USING parquet PARTITIONED BY (run_id) LOCATION 'alert_runs';

CREATE TABLE IF NOT EXISTS enriched_runs (
  log_seq BIGINT, vehicle_id BIGINT, alert_type STRING, alert_value INT, ts BIGINT,
  vehicle_brand STRING, driver_name STRING, license_plate STRING, run_id BIGINT
) USING parquet PARTITIONED BY (run_id) LOCATION 'enriched_runs';

CREATE OR REPLACE VIEW enriched_history AS
SELECT * EXCEPT (run_id) FROM enriched_runs WHERE run_id = (SELECT max(run_id) FROM complete_runs);

CREATE OR REPLACE TEMPORARY VIEW valid_fixes AS
SELECT log_seq, vehicle_id, ts, location.lat, location.lon
FROM vehicle_location
WHERE vehicle_id IS NOT NULL AND ts >= 0 AND ts < 4000000000000
  AND location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180;

-- Great-circle km/h over whole seconds; null without an earlier fix, and within one second.
CREATE OR REPLACE TEMPORARY FUNCTION speed_between(
  there STRUCT<ts: BIGINT, lat: DOUBLE, lon: DOUBLE>,
  here STRUCT<ts: BIGINT, lat: DOUBLE, lon: DOUBLE>
) RETURNS DOUBLE
RETURN try_divide(
  2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(here.lat - there.lat) / 2), 2)
    + cos(radians(there.lat)) * cos(radians(here.lat))
    * pow(sin(radians(here.lon - there.lon) / 2), 2)
  ))),
  here.ts DIV 1000 - there.ts DIV 1000
) * 3600;

/* One window per vehicle would give a busy vehicle's whole track to one task. Range partitioning
   cuts the tracks into slices of bounded size instead, whatever the clocks say. */
CREATE OR REPLACE TEMPORARY VIEW moves_within_slices AS
WITH sliced AS (
  SELECT *, spark_partition_id() AS slice
  FROM (SELECT /*+ REPARTITION_BY_RANGE(vehicle_id, ts, log_seq) */ * FROM valid_fixes)
)
SELECT
  *,
  lag(struct(ts, lat, lon)) OVER track AS there,
  lag(ts) OVER track IS NULL OR lead(ts) OVER track IS NULL AS at_edge
FROM sliced
WINDOW track AS (PARTITION BY vehicle_id, slice ORDER BY ts, log_seq);

/* A slice's first fix follows the last fix of the slice before. Only those at the edges and those
   that are known to be too fast take part in the second window. */
CREATE OR REPLACE TEMPORARY VIEW suspect_speeds AS
WITH stitched AS (
  SELECT *, coalesce(there, lag(struct(ts, lat, lon)) OVER edges) AS previous
  FROM moves_within_slices
  WHERE at_edge OR speed_between(there, struct(ts, lat, lon)) > ${haulwatch.limit.speed}
  WINDOW edges AS (PARTITION BY vehicle_id, if(at_edge, NULL, slice) ORDER BY ts, log_seq)
)
SELECT log_seq, vehicle_id, ts, speed_between(previous, struct(ts, lat, lon)) AS speed_kmh
FROM stitched;

BEGIN
  INSERT INTO alert_runs
  SELECT log_seq, vehicle_id, 'EXCESSIVE_SPEED', int(speed_kmh), ts, this_run
  FROM suspect_speeds
  WHERE speed_kmh > ${haulwatch.limit.speed};

  -- Both engine rules share one scan.
  INSERT INTO alert_runs
  SELECT log_seq, vehicle_id, alert_type, alert_value, ts, this_run
  FROM vehicle_info
  LATERAL VIEW stack(
    2,
    'ENGINE_OVERHEAT', engine_temperature, ${haulwatch.limit.temperature},
    'EXCESSIVE_RPM', average_rpm, ${haulwatch.limit.rpm}
  ) AS alert_type, alert_value, alert_limit
  WHERE vehicle_id IS NOT NULL AND ts >= 0 AND ts < 4000000000000 AND alert_value > alert_limit;

  INSERT INTO enriched_runs BY NAME
  SELECT * FROM alert_runs LEFT JOIN vehicle_description USING (vehicle_id) WHERE run_id = this_run;

  INSERT INTO complete_runs SELECT this_run;
END
