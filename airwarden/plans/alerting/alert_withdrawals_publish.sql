WITH batched AS (
    SELECT *, dense_rank() OVER (ORDER BY floor(epoch_us(broker_ts) / 21600000000)) - 1 AS batch_no FROM decoded_messages
), windowed AS (
    SELECT batch_no, (event_us // 30000000 - back) * 30000000 AS start_us, metric,
        if(metric = 'temperature', temperature, humidity) AS measure
    FROM batched, (VALUES (0), (1)) AS slides(back), metrics
    WHERE event_us IS NOT NULL
), means AS MATERIALIZED (
    SELECT batch_no, start_us, metric,
        sum(sum(measure)) OVER so_far / nullif(sum(count(measure)) OVER so_far, 0) AS mean_value
    FROM windowed GROUP BY batch_no, start_us, metric
    WINDOW so_far AS (PARTITION BY start_us, metric ORDER BY batch_no)
), states AS (
    SELECT batch_no, start_us, metric, code, mean_value,
        coalesce(bool_or(mean_value > low AND mean_value < high), false) AS holds
    FROM means JOIN bands USING (metric)
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT batch_no, make_timestamp(start_us) AS window_start, metric, code,
    CASE WHEN holds > lag(holds, 1, false) OVER life THEN 'raised'
        WHEN holds < lag(holds, 1, false) OVER life THEN 'withdrawn'
        WHEN holds AND mean_value <> lag(mean_value) OVER life THEN 'revised' END AS action,
    mean_value
FROM states
WINDOW life AS (PARTITION BY start_us, metric, code ORDER BY batch_no)
QUALIFY action IS NOT NULL
