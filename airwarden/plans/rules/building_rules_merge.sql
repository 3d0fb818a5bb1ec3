SELECT building_id, rule_no, change_id, changed_ts, humidity_min, humidity_max, temperature_min, temperature_max,
    code, message
FROM last_changes WHERE NOT is_deleted
