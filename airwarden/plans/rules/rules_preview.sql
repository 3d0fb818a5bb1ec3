SELECT (row_number() OVER (
    ORDER BY CASE WHEN regexp_full_match(rule_id, ' *[+-]?[0-9]+ *') THEN try_cast(rule_id AS INT) END,
        rule_id, humidity_min, humidity_max, temperature_min, temperature_max, code, message
))::INT AS row_no, rule_id, humidity_min, humidity_max, temperature_min, temperature_max, code, message
FROM alert_rules
QUALIFY row_no <= 20
