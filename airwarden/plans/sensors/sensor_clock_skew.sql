SELECT sensor_id, len(lags) AS reading_count, lags[1] AS min_lag_micros, lags[(len(lags) + 1) // 2] AS median_lag_micros,
    lags[-1] AS max_lag_micros, len(list_filter(lags, lambda one: one < 0)) AS future_count,
    CASE WHEN median_lag_micros < -2000000 THEN 'ahead' WHEN min_lag_micros > 2000000 THEN 'behind' ELSE 'ok' END AS clock_state
FROM (SELECT sensor_id, list_sort(list(received_us - event_us)) AS lags FROM timed_readings GROUP BY ALL)
