SELECT DISTINCT topic, partition_id, msg_offset, sensor_id, make_timestamp(event_us) AS event_ts, temperature, humidity
FROM decoded_messages
WHERE event_us IS NOT NULL AND (temperature IS NOT NULL OR humidity IS NOT NULL)
