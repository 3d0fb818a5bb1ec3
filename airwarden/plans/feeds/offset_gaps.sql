WITH present AS (
    SELECT 'sensor_messages' AS source_table, topic, partition_id, msg_offset, broker_ts FROM utc_sensor_messages
    UNION SELECT 'alert_messages', topic, partition_id, msg_offset, broker_ts FROM utc_alert_messages
)
SELECT source_table, topic, partition_id, lag(msg_offset) OVER in_log + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER in_log - 1 AS missing_count,
    lag(broker_ts) OVER in_log AS before_ts, broker_ts AS after_ts
FROM present
WINDOW in_log AS (PARTITION BY source_table, topic, partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
