SELECT sensor_id, hour_start, count(*) AS reading_count,
    avg(temperature) AS t_avg, min(temperature) AS t_min, max(temperature) AS t_max,
    avg(humidity) AS h_avg, min(humidity) AS h_min, max(humidity) AS h_max, count(*) FILTER (is_breach) AS breach_count
FROM timed_readings GROUP BY ALL
