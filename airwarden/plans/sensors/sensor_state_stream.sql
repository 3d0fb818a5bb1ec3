SELECT *, coalesce(temperature > 40 OR humidity < 20 OR humidity > 80, false) AS in_breach
FROM (
    SELECT sensor_id, max(event_ts) AS last_event_ts,
        last(r.temperature ORDER BY event_ts, reading_id) FILTER (r.temperature IS NOT NULL) AS temperature,
        max(event_ts) FILTER (r.temperature IS NOT NULL) AS temperature_ts,
        last(r.humidity ORDER BY event_ts, reading_id) FILTER (r.humidity IS NOT NULL) AS humidity,
        max(event_ts) FILTER (r.humidity IS NOT NULL) AS humidity_ts
    FROM timed_readings r GROUP BY sensor_id
)
