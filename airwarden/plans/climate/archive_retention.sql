WITH dated AS (SELECT DISTINCT *, coalesce(event_ts, received_ts)::DATE AS reading_date FROM utc_readings),
judged AS (
    SELECT *, reading_date <= (SELECT max(received_ts)::DATE - 2 FROM utc_readings)
        AND NOT coalesce(temperature > 40 OR humidity < 20 OR humidity > 80, false) AS expired
    FROM dated
)
SELECT CASE WHEN expired THEN 'summary' ELSE 'raw' END AS tier, reading_date, sensor_id,
    CASE WHEN NOT expired THEN reading_id END AS reading_id,
    count(*) AS reading_count, avg(temperature) AS t_avg, avg(humidity) AS h_avg
FROM judged
GROUP BY 1, 2, 3, 4
