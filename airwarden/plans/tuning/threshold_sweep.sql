WITH candidates AS (
    SELECT kind, (least_limit + step)::INT AS limit_value
    FROM (VALUES ('hot', 35), ('dry', 15), ('wet', 75)) AS kinds(kind, least_limit), range(11) AS steps(step)
), tested AS (
    SELECT kind, limit_value, sensor_id, CASE kind WHEN 'hot' THEN temperature > limit_value
        WHEN 'dry' THEN humidity < limit_value ELSE humidity > limit_value END AS alerts
    FROM candidates LEFT JOIN unique_readings ON true
)
SELECT kind, limit_value, count(*) FILTER (alerts) AS alert_count,
    count(DISTINCT sensor_id) FILTER (alerts) AS sensor_count, alert_count / nullif(count(alerts), 0) AS alert_share
FROM tested GROUP BY kind, limit_value
