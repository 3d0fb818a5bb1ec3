WITH means AS (
    SELECT sensor_id, make_timestamp((pane - back) * 30000000) AS window_start, metric,
        avg(measure) AS mean_value, count(*) AS value_count
    FROM measures, (VALUES (0), (1)) AS slides(back) GROUP BY ALL
)
SELECT means.*, code FROM means JOIN bands USING (metric) WHERE mean_value > low AND mean_value < high
