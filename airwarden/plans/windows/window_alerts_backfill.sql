WITH means AS (
    SELECT make_timestamp((floor(event_us / 300000000)::BIGINT - back) * 300000000) AS window_start,
        avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM all_readings, (VALUES (0), (1)) AS slides(back) WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT window_start::DATE AS alert_date, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    metric, t_avg, h_avg, code, message
FROM means, bands
WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
