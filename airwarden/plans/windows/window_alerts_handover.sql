WITH starts AS (
    SELECT topic, partition_id, coalesce(
        min(msg_offset) FILTER (broker_ts >= (SELECT date_trunc('day', max(broker_ts)) FROM utc_sensor_messages)),
        max(msg_offset) + 1
    ) AS start_offset
    FROM utc_sensor_messages GROUP BY topic, partition_id
), windows AS (
    SELECT make_timestamp((event_us // 30000000 - back) * 30000000) AS window_start,
        count(*) FILTER (msg_offset < start_offset) AS backfilled,
        count(*) FILTER (msg_offset >= start_offset) AS streamed,
        avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM decoded_messages JOIN starts USING (topic, partition_id), (VALUES (0), (1)) AS slides(back)
    WHERE event_us IS NOT NULL
    GROUP BY 1
)
SELECT *, (
    SELECT count(*) FROM bands
    WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
) AS alert_count
FROM windows
