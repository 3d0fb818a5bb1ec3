SELECT coalesce(s.sensor_id, r.sensor_id) AS sensor_id,
    CASE WHEN count(s.sensor_id) = 0 THEN 'unlisted' WHEN count(reading_id) = 0 THEN 'silent' ELSE 'active' END AS status,
    building_id, count(reading_id) AS reading_count,
    count(*) FILTER (event_ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL) AS complete_count,
    min(received_ts) AS first_received, max(received_ts) AS last_received
FROM sensors s FULL JOIN (SELECT * FROM unique_readings WHERE sensor_id IS NOT NULL) r ON s.sensor_id = r.sensor_id
GROUP BY 1, 3
