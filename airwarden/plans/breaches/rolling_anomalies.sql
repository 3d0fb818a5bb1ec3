WITH baselines AS (
    SELECT *, count(*) OVER last_day AS n, sum(measure) OVER last_day AS total,
        sum(measure::BIGINT * measure) OVER last_day AS squares
    FROM measures
    WINDOW last_day AS (PARTITION BY sensor_id, metric ORDER BY event_us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
), scaled AS (SELECT *, n * squares - total * total AS spread, n * measure::HUGEINT - total AS distance FROM baselines)
SELECT reading_id, metric, sensor_id, event_ts, measure, n AS baseline_count, total / n AS baseline_mean,
    sqrt(spread) / n AS baseline_sd, distance / sqrt(spread) AS z_score
FROM scaled WHERE n >= 12 AND spread > 0 AND distance * distance > 9 * spread
