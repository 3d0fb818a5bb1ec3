WITH arrivals AS (SELECT *, date_trunc('minute', received_ts) AS arrival_minute FROM windowed_readings),
revisions AS (
    SELECT window_start, arrival_minute,
        sum(sum(temperature)) OVER so_far / nullif(sum(count(temperature)) OVER so_far, 0) AS t_avg,
        sum(sum(humidity)) OVER so_far / nullif(sum(count(humidity)) OVER so_far, 0) AS h_avg,
        count(*) OVER (PARTITION BY window_start) AS all_revisions,
        max(arrival_minute) OVER (PARTITION BY window_start) AS last_minute
    FROM arrivals GROUP BY window_start, arrival_minute
    WINDOW so_far AS (PARTITION BY window_start ORDER BY arrival_minute)
)
SELECT window_start, code, min(arrival_minute) AS first_raised, count(DISTINCT arrival_minute) AS raising_revisions,
    max(all_revisions) AS all_revisions, bool_or(arrival_minute = last_minute) AS confirmed
FROM revisions, bands
WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
    AND code IS NOT NULL
GROUP BY ALL
