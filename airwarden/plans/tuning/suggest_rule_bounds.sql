WITH sorted AS (
    SELECT building_id, metric, count(*) AS n, list_sort(list(mean_value)) AS means
    FROM building_means WHERE mean_value IS NOT NULL GROUP BY ALL HAVING n >= 100
), bounded AS (
    SELECT *, means[(n + 99) // 100] AS low_bound, means[(n + 1) // 2] AS median_value,
        means[(99 * n + 99) // 100] AS high_bound
    FROM sorted
)
SELECT building_id, metric, n AS window_count, low_bound, median_value, high_bound,
    len(list_filter(means, lambda mean: mean < low_bound OR mean > high_bound)) AS windows_outside
FROM bounded
