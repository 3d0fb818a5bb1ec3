WITH proposed AS (
    SELECT fields[6] AS code, fields[7] AS message, metric,
        try_cast(if(metric = 'temperature', fields[4], fields[2]) AS DOUBLE) AS low,
        try_cast(if(metric = 'temperature', fields[5], fields[3]) AS DOUBLE) AS high
    FROM rule_lines, metrics
    WHERE len(fields) = 7
        AND regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') AND try_cast(fields[1] AS INT) IS NOT NULL
        AND len(list_filter(fields[2:5], lambda bound: NOT regexp_full_match(bound, ' *[+-]?[0-9]+(\.[0-9]+)? *'))) = 0
), editions AS MATERIALIZED (
    SELECT * REPLACE (min(message) OVER (PARTITION BY is_new, code, metric) AS message)
    FROM (SELECT false AS is_new, code, message, metric, low, high FROM bands UNION ALL SELECT true, * FROM proposed)
    WHERE code IS NOT NULL AND low < high
), means AS MATERIALIZED (
    SELECT start_us, metric, if(metric = 'temperature', t_avg, h_avg) AS mean_value FROM message_windows, metrics
), states AS (
    SELECT start_us, metric, code, mean_value, bool_or(is_new) AS holds, bool_or(NOT is_new) AS held,
        min(message) FILTER (is_new) IS DISTINCT FROM min(message) FILTER (NOT is_new) AS is_reworded
    FROM means JOIN editions USING (metric)
    WHERE mean_value > low AND mean_value < high
    GROUP BY ALL
)
SELECT make_timestamp(start_us) AS window_start, metric, code,
    CASE WHEN NOT held THEN 'raised' WHEN NOT holds THEN 'withdrawn' ELSE 'revised' END AS action, mean_value
FROM states WHERE holds <> held OR is_reworded
