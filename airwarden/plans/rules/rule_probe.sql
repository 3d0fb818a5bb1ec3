SELECT rule_id, code, message, bool_or(metric = 'temperature') AS temperature_match,
    bool_or(metric = 'humidity') AS humidity_match
FROM bands
WHERE if(metric = 'temperature', 20, 50) > low AND if(metric = 'temperature', 20, 50) < high
GROUP BY rule_row, rule_id, code, message
