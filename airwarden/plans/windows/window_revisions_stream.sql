WITH cutoffs AS (
    SELECT batch_date,
        max(newest) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 10000000 AS cutoff
    FROM (SELECT received_ts::DATE AS batch_date, max(event_us) FILTER (event_us >= 0) AS newest FROM all_readings GROUP BY ALL)
)
SELECT batch_date, window_start, (sum(count(*)) OVER so_far)::BIGINT AS reading_count,
    sum(sum(temperature)) OVER so_far / nullif(sum(count(temperature)) OVER so_far, 0) AS t_avg,
    sum(sum(humidity)) OVER so_far / nullif(sum(count(humidity)) OVER so_far, 0) AS h_avg
FROM windowed_readings JOIN cutoffs ON batch_date = received_ts::DATE
WHERE event_us >= 0 AND (cutoff IS NULL OR start_us + 60000000 > cutoff)
GROUP BY batch_date, window_start
WINDOW so_far AS (PARTITION BY window_start ORDER BY batch_date)
