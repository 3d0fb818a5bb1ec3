WITH quartiles AS (
    SELECT quantile_disc(broker_ts, [0.25, 0.5, 0.75]) AS cuts FROM utc_sensor_messages
), batched AS (
    SELECT *, len(list_filter(cuts, lambda cut: broker_ts > cut)) AS batch,
        event_us - epoch_us(broker_ts) > 5000000 AS is_ahead
    FROM decoded_messages, quartiles
), cutoffs AS (
    SELECT batch, max(max(event_us) FILTER (NOT is_ahead)) OVER before_the_previous - 10000000 AS cutoff
    FROM batched GROUP BY batch
    WINDOW before_the_previous AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
), placed AS (
    SELECT *, (event_us // 30000000 - back) * 30000000 AS start_us, coalesce(start_us + 60000000 > cutoff, true) AS in_time
    FROM batched JOIN cutoffs USING (batch), (VALUES (0), (1)) AS slides(back)
    WHERE NOT is_ahead
), windows AS MATERIALIZED (
    SELECT start_us, avg(temperature) AS t_avg, avg(humidity) AS h_avg,
        avg(temperature) FILTER (in_time) AS t_before, avg(humidity) FILTER (in_time) AS h_before
    FROM placed GROUP BY start_us
), means AS (
    SELECT *, if(metric = 'temperature', t_avg, h_avg) AS now, if(metric = 'temperature', t_before, h_before) AS earlier
    FROM windows, metrics
    WHERE t_avg IS DISTINCT FROM t_before OR h_avg IS DISTINCT FROM h_before
), states AS (
    SELECT start_us, code, t_avg, h_avg,
        bool_or(now > low AND now < high) AS holds, bool_or(earlier > low AND earlier < high) AS held
    FROM means JOIN bands USING (metric) GROUP BY ALL
)
SELECT make_timestamp(start_us) AS window_start, code,
    CASE WHEN holds AND held THEN 'revised' WHEN holds THEN 'raised' ELSE 'withdrawn' END AS action, t_avg, h_avg
FROM states WHERE holds OR held
