SELECT reading_id, sensor_id, event_ts, temperature, low[1]::INT AS low_temperature,
    make_timestamp(-low[2]) AS low_ts, temperature - low[1] AS rise
FROM (
    SELECT *, min([temperature::BIGINT, -event_us]) OVER (
        PARTITION BY sensor_id ORDER BY event_us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
    ) AS low
    FROM timed_readings WHERE temperature IS NOT NULL
)
WHERE rise >= 5
