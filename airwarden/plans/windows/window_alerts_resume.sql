WITH arrivals AS (
    SELECT received_us, row_number() OVER (ORDER BY received_us) AS place, count(*) OVER () AS n FROM all_readings
), run_ends AS (
    SELECT k::INT AS run_no, received_us AS end_us FROM arrivals, range(1, 5) AS runs(k) WHERE place = (k * n + 3) // 4
), assigned AS (
    SELECT *, (SELECT min(run_no) FROM run_ends WHERE received_us <= end_us) AS run_no
    FROM windowed_readings WHERE event_us >= 0
), cutoffs AS (
    SELECT run_no,
        max(max(event_us)) OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS cutoff
    FROM assigned GROUP BY run_no
), revisions AS (
    SELECT run_no, window_start, (sum(count(*)) OVER so_far)::BIGINT AS reading_count,
        sum(sum(temperature)) OVER so_far / nullif(sum(count(temperature)) OVER so_far, 0) AS t_avg,
        sum(sum(humidity)) OVER so_far / nullif(sum(count(humidity)) OVER so_far, 0) AS h_avg
    FROM assigned JOIN cutoffs USING (run_no)
    WHERE cutoff IS NULL OR start_us + 60000000 > cutoff
    GROUP BY run_no, window_start
    WINDOW so_far AS (PARTITION BY window_start ORDER BY run_no)
)
SELECT *, (
    SELECT count(*) FROM bands
    WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
) AS alert_count
FROM revisions
