WITH own_means AS (
    SELECT window_start, metric, sensor_id, avg(if(metric = 'temperature', temperature, humidity)) AS mean
    FROM windowed_readings, metrics WHERE sensor_id IS NOT NULL GROUP BY ALL HAVING mean IS NOT NULL
)
SELECT window_start, metric, mean_value, count(sensor_id) AS sensor_count,
    first(sensor_id ORDER BY mean DESC, sensor_id) AS high_sensor, max(mean) AS high_mean,
    first(sensor_id ORDER BY mean, sensor_id) AS low_sensor, min(mean) AS low_mean
FROM pooled_means p LEFT JOIN own_means USING (window_start, metric)
WHERE EXISTS (SELECT 1 FROM bands b WHERE b.metric = p.metric AND mean_value > low AND mean_value < high)
GROUP BY window_start, metric, mean_value
