SELECT sensor_id, event_ts, reading_id, received_ts, temperature, humidity, count(*) OVER instant AS version_count,
    count(DISTINCT [temperature, humidity]) OVER instant > 1 AS corrected
FROM timed_readings
WHERE temperature IS NOT NULL OR humidity IS NOT NULL
WINDOW instant AS (PARTITION BY sensor_id, event_ts)
QUALIFY row_number() OVER (instant ORDER BY received_ts DESC, reading_id DESC) = 1
