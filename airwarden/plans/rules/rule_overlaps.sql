WITH own_bands AS (
    SELECT building_id, rule_no, metric, if(metric = 'temperature', temperature_min, humidity_min) AS low,
        if(metric = 'temperature', temperature_max, humidity_max) AS high
    FROM last_changes, metrics WHERE NOT is_deleted AND low < high
)
SELECT building_id, metric, a.rule_no AS rule_a, b.rule_no AS rule_b,
    greatest(a.low, b.low) AS overlap_min, least(a.high, b.high) AS overlap_max,
    CASE WHEN a.low = b.low AND a.high = b.high THEN 'equal'
        WHEN a.low >= b.low AND a.high <= b.high THEN 'a_within_b'
        WHEN b.low >= a.low AND b.high <= a.high THEN 'b_within_a'
        ELSE 'partial' END AS relation
FROM own_bands a JOIN own_bands b USING (building_id, metric)
WHERE a.rule_no < b.rule_no AND overlap_min < overlap_max
