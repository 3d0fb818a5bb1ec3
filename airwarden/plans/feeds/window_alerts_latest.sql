WITH sent AS (
    SELECT topic, partition_id, msg_offset, broker_ts,
        make_timestamp(epoch_us(try_cast(payload ->> '$.window.start' AS TIMESTAMPTZ))) AS window_start,
        make_timestamp(epoch_us(try_cast(payload ->> '$.window.end' AS TIMESTAMPTZ))) AS window_end,
        payload ->> '$.code' AS code,
        CASE WHEN json_type(payload, '$.t_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> '$.t_avg' AS DOUBLE) END AS t_avg,
        CASE WHEN json_type(payload, '$.h_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> '$.h_avg' AS DOUBLE) END AS h_avg,
        CASE WHEN json_type(payload, '$.message') = 'VARCHAR' THEN payload ->> '$.message' END AS message
    FROM alert_payloads
    WHERE ends_with(topic, '_window_alert') AND json_type(payload, '$.code') = 'VARCHAR'
        AND regexp_full_match(payload ->> '$.window.start', '.*T.*(Z|[+-][0-9:]+)')
        AND regexp_full_match(payload ->> '$.window.end', '.*T.*(Z|[+-][0-9:]+)')
)
SELECT topic, window_start, window_end, code, t_avg, h_avg, message,
    min(broker_ts) OVER alert AS first_sent, max(broker_ts) OVER alert AS last_sent, count(*) OVER alert AS revisions
FROM sent
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
WINDOW alert AS (PARTITION BY topic, window_start, window_end, code)
QUALIFY row_number() OVER (alert ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
