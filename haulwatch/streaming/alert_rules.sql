-- Alert rules for the live feeds. Every micro-batch shows its own rows under these names:
--   vehicle_location, vehicle_info  the valid rows of the two feeds
--   vehicle_speed                   the speeds that have become final
--   vehicle_description             the whole dimension

SET haulwatch.limit.speed = 120;
SET haulwatch.limit.temperature = 210;
SET haulwatch.limit.rpm = 7500;

CREATE TEMPORARY VIEW speeding AS
SELECT * FROM vehicle_speed WHERE speed_kmh > ${haulwatch.limit.speed};

BEGIN
  INSERT INTO vehicle_alerts
  SELECT log_seq, vehicle_id, 'EXCESSIVE_SPEED', int(speed_kmh), ts FROM speeding;

  INSERT INTO vehicle_alerts
  SELECT log_seq, vehicle_id, 'ENGINE_OVERHEAT', engine_temperature, ts
  FROM vehicle_info WHERE engine_temperature > ${haulwatch.limit.temperature};

  INSERT INTO vehicle_alerts
  SELECT log_seq, vehicle_id, 'EXCESSIVE_RPM', average_rpm, ts
  FROM vehicle_info WHERE average_rpm > ${haulwatch.limit.rpm};

  INSERT INTO enriched_alerts
  SELECT log_seq, vehicle_id, alert_type, alert_value, ts, vehicle_brand, driver_name, license_plate
  FROM vehicle_alerts LEFT JOIN vehicle_description USING (vehicle_id);
END
