SELECT tenant, t.partition_id AS t_partition, t.msg_offset AS t_offset, h.partition_id AS h_partition,
    h.msg_offset AS h_offset, t.measure AS temperature, h.measure AS humidity,
    greatest(t.broker_ts, h.broker_ts) AS matched_at
FROM threshold_messages t JOIN threshold_messages h USING (tenant, msg_key)
WHERE t.metric = 'temperature' AND h.metric = 'humidity' AND t.measure IS NOT NULL AND h.measure IS NOT NULL
    AND abs(epoch_us(t.broker_ts) - epoch_us(h.broker_ts)) <= 60000000
