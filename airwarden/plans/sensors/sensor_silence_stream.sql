SELECT sensor_id, received_ts AS last_seen, received_ts + INTERVAL 3 HOURS AS due_at,
    lead(received_ts) OVER (PARTITION BY sensor_id ORDER BY received_ts) AS resumed_at
FROM (SELECT DISTINCT sensor_id, received_ts FROM utc_readings WHERE sensor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, max(received_ts) OVER ()) > due_at
