SELECT file_name, try_cast(fields[1] AS INT) AS rule_id,
    try_cast(fields[2] AS DOUBLE) AS humidity_min, try_cast(fields[3] AS DOUBLE) AS humidity_max,
    try_cast(fields[4] AS DOUBLE) AS temperature_min, try_cast(fields[5] AS DOUBLE) AS temperature_max,
    fields[6] AS code, fields[7] AS message
FROM rule_lines
WHERE len(fields) = 7 AND fields[6] IS NOT NULL
    AND regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') AND try_cast(fields[1] AS INT) IS NOT NULL
    AND len(list_filter(fields[2:5], lambda bound: NOT regexp_full_match(bound, ' *[+-]?[0-9]+(\.[0-9]+)? *'))) = 0
