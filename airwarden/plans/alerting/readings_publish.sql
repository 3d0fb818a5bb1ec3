SELECT 'archive_building_sensors' AS topic, sensor_id, event_ts, temperature, humidity FROM utc_readings
