WITH used AS (
    SELECT *, received_ts::DATE AS batch_date
    FROM windowed_readings JOIN sensors USING (sensor_id) WHERE event_us >= 0 AND building_id IS NOT NULL
), cutoffs AS (
    SELECT batch_date,
        max(max(event_us)) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 10000000 AS cutoff
    FROM (SELECT DISTINCT received_ts::DATE AS batch_date FROM utc_readings) LEFT JOIN used USING (batch_date)
    GROUP BY batch_date
)
SELECT building_id, window_start, count(*) AS reading_count, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM used JOIN cutoffs USING (batch_date)
WHERE (cutoff IS NULL OR start_us + 60000000 > cutoff) AND start_us + 70000000 <= (SELECT max(event_us) FROM used)
GROUP BY ALL
