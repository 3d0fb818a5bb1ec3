WITH ordered AS (
    SELECT *, lead(event_ts) OVER series AS next_ts, row_number() OVER series AS place,
        place - row_number() OVER (PARTITION BY sensor_id, metric, kind ORDER BY event_ts, reading_id) AS run
    FROM measures
    WINDOW series AS (PARTITION BY sensor_id, metric ORDER BY event_ts, reading_id)
)
SELECT kind, first(reading_id ORDER BY place) AS first_reading_id, sensor_id, min(event_ts) AS started_at,
    max(event_ts) AS ended_at, count(*) AS reading_count, if(kind = 'dry', min(measure), max(measure)) AS peak,
    last(next_ts ORDER BY place) AS recovered_at
FROM ordered WHERE kind IS NOT NULL
GROUP BY sensor_id, kind, run HAVING count(*) >= 3
