WITH rejected AS (
    SELECT DISTINCT topic, partition_id, msg_offset, broker_ts, msg_value, sensor_id, epoch_seconds, event_us,
        CASE WHEN is_object THEN try(decode(msg_value)) END AS payload
    FROM decoded_messages
    WHERE event_us IS NULL OR (temperature IS NULL AND humidity IS NULL)
),
reread AS (
    SELECT *,
        list_transform([payload ->> '$.temperature', payload ->> '$.humidity'], lambda value:
            CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END) AS measures,
        CASE WHEN epoch_seconds >= 0 AND epoch_seconds < 253402300800000
            THEN floor(epoch_seconds / 1000)::BIGINT * 1000000 END AS millis_us,
        CASE WHEN regexp_full_match(payload ->> '$.timestamp', '[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)')
            THEN epoch_us(try_cast(payload ->> '$.timestamp' AS TIMESTAMPTZ)) END AS iso_us
    FROM rejected
),
judged AS (SELECT *, coalesce(measures[1], measures[2]) IS NOT NULL AS recovered FROM reread)
SELECT topic, partition_id, msg_offset, recovered,
    CASE WHEN recovered THEN sensor_id END AS sensor_id,
    CASE WHEN recovered
        THEN date_trunc('second', make_timestamp(coalesce(event_us, millis_us, iso_us, epoch_us(broker_ts)))) END AS event_ts,
    CASE WHEN NOT recovered THEN NULL WHEN event_us IS NOT NULL THEN 'seconds'
        WHEN millis_us IS NOT NULL THEN 'milliseconds' WHEN iso_us IS NOT NULL THEN 'iso' ELSE 'broker' END AS time_source,
    measures[1] AS temperature, measures[2] AS humidity
FROM judged
