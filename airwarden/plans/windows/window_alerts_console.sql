WITH batched AS (
    SELECT *, dense_rank() OVER (ORDER BY epoch_us(broker_ts) // 21600000000) - 1 AS batch_no FROM decoded_messages
), cutoffs AS (
    SELECT batch_no,
        max(max(event_us)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 10000000 AS cutoff
    FROM batched GROUP BY batch_no
), windowed AS (
    SELECT *, (event_us // 30000000 - back) * 30000000 AS start_us
    FROM batched JOIN cutoffs USING (batch_no), (VALUES (0), (1)) AS slides(back)
    WHERE event_us IS NOT NULL
), revisions AS (
    SELECT batch_no, start_us,
        sum(sum(temperature)) OVER so_far / nullif(sum(count(temperature)) OVER so_far, 0) AS t_avg,
        sum(sum(humidity)) OVER so_far / nullif(sum(count(humidity)) OVER so_far, 0) AS h_avg
    FROM windowed WHERE cutoff IS NULL OR start_us + 60000000 > cutoff
    GROUP BY batch_no, start_us
    WINDOW so_far AS (PARTITION BY start_us ORDER BY batch_no)
)
SELECT batch_no, make_timestamp(start_us) AS window_start, t_avg, h_avg, code, message
FROM revisions JOIN bands
    ON if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
