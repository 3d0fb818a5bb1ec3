WITH measures AS (
    SELECT metric AS kind, make_timestamp(event_us)::DATE AS event_date,
        if(metric = 'temperature', any_temperature, any_humidity) AS measure
    FROM decoded_messages, metrics
)
SELECT kind, event_date, count(*) AS alert_count, count(*) FILTER (measure <> floor(measure)) AS fractional_count,
    min(measure) AS min_measure, max(measure) AS max_measure
FROM measures WHERE if(kind = 'temperature', measure > 40, measure < 20 OR measure > 80)
GROUP BY ALL
UNION ALL
SELECT 'window', make_timestamp(start_us)::DATE, count(*), NULL, NULL, NULL
FROM message_windows JOIN bands
    ON if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
GROUP BY 2
