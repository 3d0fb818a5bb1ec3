WITH sent AS (SELECT DISTINCT *, broker_ts::DATE AS sent_date FROM utc_sensor_messages),
peaks AS (
    SELECT topic, sent_date, date_trunc('minute', broker_ts) AS peak_minute, count(*) AS peak_messages
    FROM sent GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY topic, sent_date ORDER BY peak_messages DESC, peak_minute) = 1
), shares AS (
    SELECT topic, sent_date, count(*) AS messages, sum(coalesce(octet_length(msg_value), 0)) AS bytes
    FROM sent GROUP BY topic, sent_date, partition_id
)
SELECT topic, sent_date, sum(messages)::BIGINT AS message_count, sum(bytes)::BIGINT AS payload_bytes, peak_minute,
    peak_messages, count(*) AS partition_count, max(messages) / sum(messages) AS busiest_partition_share
FROM shares JOIN peaks USING (topic, sent_date) GROUP BY ALL
