WITH sensor_days AS (
    SELECT building_id, event_date, sensor_id, count(*) FILTER (is_breach) AS breach_count, count(*) AS reading_count
    FROM building_readings GROUP BY ALL
)
SELECT building_id, event_date, (row_number() OVER (site ORDER BY breach_count DESC, sensor_id))::INT AS place,
    sensor_id, breach_count, reading_count, breach_count / sum(breach_count) OVER site AS building_share
FROM sensor_days WHERE breach_count > 0
WINDOW site AS (PARTITION BY building_id, event_date)
QUALIFY place <= 3
