SELECT DISTINCT topic, partition_id, msg_offset, broker_ts, octet_length(msg_value)::INT AS value_bytes
FROM utc_sensor_messages
