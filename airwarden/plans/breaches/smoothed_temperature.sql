-- After 250 steps the starting level has a weight below 1e-31, which no 64-bit float can show.
WITH levels AS (
    SELECT *, list_reduce(
        list(temperature::DOUBLE) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id ROWS 250 PRECEDING),
        lambda level, next: level + 0.25::DOUBLE * (next - level)
    ) AS smoothed
    FROM timed_readings WHERE temperature IS NOT NULL
)
SELECT reading_id, sensor_id, event_ts, temperature, smoothed, round(smoothed, 6) > 40
    AND NOT lag(round(smoothed, 6) > 40, 1, false) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS crossed
FROM levels
