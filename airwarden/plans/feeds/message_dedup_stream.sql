SELECT topic, partition_id, msg_offset, broker_ts, msg_key, msg_value
FROM utc_sensor_messages
QUALIFY row_number() OVER (
    PARTITION BY topic, partition_id, msg_key, msg_value, CASE WHEN msg_key IS NULL THEN msg_offset END
    ORDER BY msg_offset
) = 1
