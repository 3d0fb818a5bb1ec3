WITH windows AS (
    SELECT (event_us // 30000000 - back) * 30000000 AS start_us,
        count(*) AS reading_count, avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM decoded_messages, (VALUES (0), (1)) AS slides(back)
    WHERE event_us IS NOT NULL
    GROUP BY 1
)
SELECT make_timestamp(start_us) AS window_start, reading_count, t_avg, h_avg,
    (
        SELECT count(*) FROM bands
        WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
    ) AS alert_count,
    start_us + 70000000 <= (SELECT max(event_us) FROM decoded_messages) AS closed
FROM windows
