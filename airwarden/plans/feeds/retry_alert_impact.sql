WITH flagged AS (
    SELECT *, row_number() OVER (
        PARTITION BY topic, partition_id, msg_key, CASE WHEN msg_key IS NULL THEN msg_offset END,
            epoch_seconds, temperature, humidity
    ) = 1 AS is_first
    FROM decoded_messages WHERE event_us IS NOT NULL
), means AS (
    SELECT topic, make_timestamp((event_us // 30000000 - back) * 30000000) AS window_start, metric,
        avg(if(metric = 'temperature', temperature, humidity)) AS sent_mean,
        avg(if(metric = 'temperature', temperature, humidity)) FILTER (is_first) AS clean_mean
    FROM flagged, (VALUES (0), (1)) AS slides(back), metrics GROUP BY ALL
)
SELECT topic, window_start, metric, code, sent_mean, clean_mean,
    if(bool_or(sent_mean > low AND sent_mean < high), 'caused', 'hidden') AS effect
FROM means JOIN bands USING (metric)
WHERE code IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING bool_or(sent_mean > low AND sent_mean < high) <> bool_or(clean_mean > low AND clean_mean < high)
