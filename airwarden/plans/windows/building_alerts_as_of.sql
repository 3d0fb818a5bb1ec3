WITH in_force AS (
    SELECT * FROM building_means JOIN changes USING (building_id)
    WHERE changed_ts < window_start + INTERVAL 60 SECONDS
    QUALIFY row_number() OVER (
        PARTITION BY building_id, window_start, metric, rule_no ORDER BY changed_ts DESC, change_id DESC
    ) = 1
)
SELECT building_id, window_start, rule_no, metric, mean_value, change_id, code
FROM in_force
WHERE NOT is_deleted
    AND mean_value > if(metric = 'temperature', temperature_min, humidity_min)
    AND mean_value < if(metric = 'temperature', temperature_max, humidity_max)
