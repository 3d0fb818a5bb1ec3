WITH means AS (
    SELECT topic, (event_us // 30000000 - back) * 30000000 AS start_us, avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM (
        SELECT topic, temperature, humidity,
            if(event_us > epoch_us(broker_ts), epoch_us(date_trunc('second', broker_ts)), event_us) AS event_us
        FROM decoded_messages
    ), (VALUES (0), (1)) AS slides(back) WHERE event_us IS NOT NULL GROUP BY ALL
)
SELECT regexp_replace(topic, '_building_sensors$', '') || '_window_alert' AS topic,
    make_timestamp(start_us) AS window_start, t_avg, h_avg, code, message
FROM means, bands
WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
    AND start_us + 70000000 <= (SELECT max(event_us) FROM (
        SELECT topic, temperature, humidity,
            if(event_us > epoch_us(broker_ts), epoch_us(date_trunc('second', broker_ts)), event_us) AS event_us
        FROM decoded_messages
    ))
