WITH holds AS (
    SELECT *, least(
        lead(event_us, 1, event_us) OVER (PARTITION BY sensor_id, metric ORDER BY event_ts, reading_id),
        event_us + 5400000000
    ) AS until_us, epoch_us(event_date + INTERVAL 1 DAY) AS midnight_us
    FROM measures
), pieces AS (
    SELECT sensor_id, metric, kind, measure, event_date, least(until_us, midnight_us) - event_us AS held FROM holds
    UNION ALL SELECT sensor_id, metric, kind, measure, event_date + 1, until_us - midnight_us FROM holds
)
SELECT sensor_id, metric, event_date, sum(held)::BIGINT AS covered_micros,
    sum(if(kind IS NULL, 0, held))::BIGINT AS breach_micros, sum(held::HUGEINT * measure) / sum(held) AS weighted_mean
FROM pieces WHERE held > 0 GROUP BY ALL
