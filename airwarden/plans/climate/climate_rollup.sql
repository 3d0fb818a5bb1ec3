SELECT event_date, level, if(level = 'estate', NULL, building_id) AS building_id,
    if(level = 'floor', floor_no, NULL) AS floor_no, count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count,
    avg(temperature) AS t_avg, avg(humidity) AS h_avg, max(temperature) AS t_max, count(*) FILTER (is_breach) AS breach_count
FROM unique_readings LEFT JOIN sensors USING (sensor_id), (VALUES ('floor'), ('building'), ('estate')) AS levels(level)
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
