WITH batched AS (
    SELECT *, floor(epoch_us(broker_ts) / 21600000000) AS batch, event_us - epoch_us(broker_ts) > 5000000 AS is_ahead
    FROM decoded_messages
), cutoffs AS (
    SELECT batch,
        max(max(event_us) FILTER (NOT is_ahead)) OVER before_the_previous - 10000000 AS cutoff
    FROM batched GROUP BY batch
    WINDOW before_the_previous AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
), judged AS (
    SELECT *, (event_us // 30000000 - back) * 30000000 AS start_us,
        CASE WHEN is_ahead THEN 'ahead' WHEN start_us + 60000000 <= cutoff THEN 'late' ELSE 'accepted' END AS verdict
    FROM batched JOIN cutoffs USING (batch), (VALUES (0), (1)) AS slides(back)
    WHERE event_us IS NOT NULL
), windows AS (
    SELECT make_timestamp(start_us) AS window_start,
        count(*) FILTER (verdict = 'ahead') AS ahead_count,
        count(*) FILTER (verdict = 'late') AS late_count,
        count(*) FILTER (verdict = 'accepted') AS accepted_count,
        avg(temperature) FILTER (verdict = 'accepted') AS t_avg,
        avg(humidity) FILTER (verdict = 'accepted') AS h_avg
    FROM judged GROUP BY start_us
)
SELECT *, (
    SELECT count(*) FROM bands
    WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
) AS alert_count
FROM windows
