WITH fresh AS (
    SELECT * FROM timed_readings WHERE temperature IS NOT NULL
    QUALIFY coalesce(event_ts > max(event_ts) OVER (
        PARTITION BY sensor_id ORDER BY received_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), flips AS (
    SELECT * FROM fresh WHERE temperature > 40 OR temperature <= 38
    QUALIFY (temperature > 40) <> lag(temperature > 40, 1, false) OVER (PARTITION BY sensor_id ORDER BY event_ts)
)
SELECT sensor_id, (count(*) FILTER (temperature > 40) OVER (PARTITION BY sensor_id ORDER BY event_ts))::INT AS alarm_no,
    if(temperature > 40, 'raised', 'cleared') AS transition, reading_id, event_ts, temperature
FROM flips
