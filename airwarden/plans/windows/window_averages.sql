SELECT window_start, window_start + INTERVAL 60 SECONDS AS window_end, count(*) AS reading_count,
    avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM windowed_readings GROUP BY window_start
