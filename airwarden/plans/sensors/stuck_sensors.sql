WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS place,
        count(*) OVER (PARTITION BY sensor_id) AS total,
        place - row_number() OVER (PARTITION BY sensor_id, temperature, humidity ORDER BY event_ts, reading_id) AS run
    FROM timed_readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL
)
SELECT first(reading_id ORDER BY place) AS first_reading_id, sensor_id, min(event_ts) AS started_at,
    max(event_ts) AS ended_at, temperature, humidity, count(*) AS reading_count, bool_or(place = total) AS ongoing
FROM ordered GROUP BY sensor_id, temperature, humidity, run
HAVING count(*) >= 6 AND max(event_us) - min(event_us) >= 21600000000
