WITH minute_means AS (
    SELECT date_trunc('minute', event_ts) AS window_start, avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM utc_readings WHERE event_ts IS NOT NULL GROUP BY ALL
), rules AS (
    SELECT r.rule_id, r.code, t.low AS t_low, t.high AS t_high, h.low AS h_low, h.high AS h_high
    FROM numbered_rules r
    LEFT JOIN bands t ON t.rule_row = r.rule_row AND t.metric = 'temperature'
    LEFT JOIN bands h ON h.rule_row = r.rule_row AND h.metric = 'humidity'
)
SELECT window_start, t_avg, h_avg, rule_id, code,
    coalesce(t_avg > t_low AND t_avg < t_high, false) AS temperature_match,
    coalesce(h_avg > h_low AND h_avg < h_high, false) AS humidity_match
FROM minute_means, rules
