SELECT file_name, numbers[1] AS rule_id, numbers[2] AS humidity_min, numbers[3] AS humidity_max,
    numbers[4] AS temperature_min, numbers[5] AS temperature_max, numbers[6] AS code, fields[7] AS message
FROM (
    SELECT *, list_transform(
        fields, lambda field: CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INT) END
    ) AS numbers
    FROM rule_lines
)
