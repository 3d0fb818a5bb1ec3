WITH sizes(window_seconds) AS (VALUES (60), (300), (900), (3600)),
means AS (
    SELECT window_seconds, building_id, floor(event_us / (window_seconds * 500000::BIGINT)) - back AS window_no,
        avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM building_readings, sizes, (VALUES (0), (1)) AS slides(back) GROUP BY ALL
), alerting AS (
    SELECT DISTINCT window_seconds, code, building_id, window_no FROM means, bands
    WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
), totals AS (
    SELECT window_seconds, count(window_no) AS window_count FROM sizes LEFT JOIN means USING (window_seconds) GROUP BY ALL
)
SELECT window_seconds, code, window_count, count(window_no) AS alert_windows, count(DISTINCT building_id) AS building_count
FROM (SELECT DISTINCT totals.*, code FROM totals, alert_rules WHERE code IS NOT NULL)
LEFT JOIN alerting USING (window_seconds, code)
GROUP BY ALL
