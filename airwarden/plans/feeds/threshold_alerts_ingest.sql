SELECT tenant, metric, partition_id, msg_offset, detected_at, incident_timestamp, measure,
    count(*) OVER alert AS deliveries
FROM threshold_messages
WHERE detected_at IS NOT NULL AND measure IS NOT NULL
WINDOW alert AS (PARTITION BY topic, msg_key, CASE WHEN msg_key IS NULL THEN [partition_id, msg_offset] END)
QUALIFY row_number() OVER (alert ORDER BY detected_at, partition_id, msg_offset) = 1
