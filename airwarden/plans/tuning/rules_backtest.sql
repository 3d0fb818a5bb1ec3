WITH fired AS (
    SELECT rule_row, metric, building_id, window_start
    FROM building_means JOIN bands USING (metric) WHERE mean_value > low AND mean_value < high
)
SELECT rule_id, code, count(*) FILTER (metric = 'temperature') AS temperature_windows,
    count(*) FILTER (metric = 'humidity') AS humidity_windows, count(DISTINCT building_id) AS building_count,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM numbered_rules LEFT JOIN fired USING (rule_row) GROUP BY rule_row, rule_id, code
