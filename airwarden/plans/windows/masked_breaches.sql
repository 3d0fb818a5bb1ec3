WITH alerting AS (
    SELECT DISTINCT epoch_us(window_start) // 30000000 AS window_no, metric
    FROM pooled_means JOIN bands USING (metric) WHERE mean_value > low AND mean_value < high
), judged AS (
    SELECT sensor_id, m.metric, event_ts, earlier.metric IS NULL AND later.metric IS NULL AS is_masked
    FROM all_readings CROSS JOIN metrics m
    LEFT JOIN alerting earlier ON earlier.metric = m.metric AND earlier.window_no = pane - 1
    LEFT JOIN alerting later ON later.metric = m.metric AND later.window_no = pane
    WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL
        AND if(m.metric = 'temperature', temperature > 40, humidity < 20 OR humidity > 80)
)
SELECT sensor_id, metric, count(*) AS breach_count, count(*) FILTER (is_masked) AS masked_count,
    min(event_ts) FILTER (is_masked) AS first_masked
FROM judged GROUP BY ALL
