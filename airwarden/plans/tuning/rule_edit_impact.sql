WITH first_versions AS (
    SELECT * FROM changes WHERE NOT is_deleted
    QUALIFY row_number() OVER (PARTITION BY building_id, rule_no ORDER BY changed_ts, change_id) = 1
), outcomes AS (
    SELECT building_id, rule_no, n.is_deleted,
        coalesce(bool_or(mean_value > if(metric = 'temperature', o.temperature_min, o.humidity_min)
            AND mean_value < if(metric = 'temperature', o.temperature_max, o.humidity_max)), false) AS old_fires,
        coalesce(bool_or(mean_value > if(metric = 'temperature', n.temperature_min, n.humidity_min)
            AND mean_value < if(metric = 'temperature', n.temperature_max, n.humidity_max)), false)
            AND NOT n.is_deleted AS new_fires
    FROM first_versions o JOIN last_changes n USING (building_id, rule_no) LEFT JOIN building_means USING (building_id)
    GROUP BY building_id, rule_no, n.is_deleted, window_start
)
SELECT building_id, rule_no, is_deleted, count(*) FILTER (old_fires AND new_fires) AS kept_windows,
    count(*) FILTER (old_fires AND NOT new_fires) AS lost_windows,
    count(*) FILTER (new_fires AND NOT old_fires) AS gained_windows
FROM outcomes GROUP BY ALL
