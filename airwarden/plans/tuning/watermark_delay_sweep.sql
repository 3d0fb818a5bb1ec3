WITH delays(delay_seconds) AS (VALUES (0), (10), (30), (60), (300), (3600), (86400)),
tested AS (
    SELECT delay_seconds, reading_id, pane - back AS window_no,
        coalesce((pane - back + 2) * 30000000 <= high_us - delay_seconds * 1000000::BIGINT, false) AS is_missed
    FROM unique_readings JOIN high_water_marks ON arrival_minute = date_trunc('minute', received_ts),
        delays, (VALUES (0), (1)) AS slides(back)
    WHERE event_ts IS NOT NULL
), per_reading AS (SELECT delay_seconds, reading_id, count(*) FILTER (is_missed) AS missed FROM tested GROUP BY ALL)
SELECT delay_seconds, count(*) FILTER (missed = 0) AS on_time, count(*) FILTER (missed = 1) AS partly_dropped,
    count(*) FILTER (missed = 2) AS fully_dropped,
    (SELECT count(DISTINCT window_no) FROM tested t WHERE is_missed AND t.delay_seconds = d.delay_seconds) AS windows_affected
FROM delays d LEFT JOIN per_reading USING (delay_seconds) GROUP BY d.delay_seconds
