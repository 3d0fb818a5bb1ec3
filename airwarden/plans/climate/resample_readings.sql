WITH points AS (
    SELECT sensor_id, event_us, arg_max(temperature, reading_id)::DOUBLE AS value
    FROM timed_readings WHERE temperature IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT *, lead(event_us) OVER series - event_us AS gap, lead(value) OVER series AS next_value
    FROM points WINDOW series AS (PARTITION BY sensor_id ORDER BY event_us)
), bridged AS (
    SELECT *, (floor(event_us / 1800000000)::BIGINT + step) * 1800000000 AS grid_us
    FROM spans, range(1, 7) AS steps(step) WHERE gap <= 9000000000
)
SELECT sensor_id, make_timestamp(event_us) AS grid_ts, value AS temperature, 'observed' AS origin, 0::BIGINT AS gap_micros
FROM points WHERE event_us % 1800000000 = 0
UNION ALL
SELECT sensor_id, make_timestamp(grid_us), value + (next_value - value) * (grid_us - event_us) / gap, 'interpolated', gap
FROM bridged WHERE grid_us < event_us + gap
