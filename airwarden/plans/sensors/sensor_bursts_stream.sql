WITH used AS (SELECT * FROM all_readings WHERE sensor_id IS NOT NULL AND event_us >= 0),
flagged AS (
    SELECT *, event_us - lag(event_us) OVER (PARTITION BY sensor_id ORDER BY event_us) > 30000000 AS is_new FROM used
), numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY sensor_id ORDER BY event_us) AS burst FROM flagged)
SELECT sensor_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS reading_count,
    avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) FILTER (is_breach) AS breach_count
FROM numbered GROUP BY sensor_id, burst
HAVING count(*) >= 2 AND max(event_us) + 40000000 <= (SELECT max(event_us) FROM used)
