SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, building_id, count(*) AS shared_hours,
    CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation,
    avg(abs(a.mean - b.mean)) AS mean_abs_difference
FROM sensor_hours a JOIN sensor_hours b USING (building_id, hour_start)
WHERE a.sensor_id < b.sensor_id
GROUP BY 1, 2, 3 HAVING count(*) >= 24
