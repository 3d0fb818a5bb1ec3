SELECT DISTINCT window_start, metric, code, mean_value, value_count
FROM pooled_means JOIN bands USING (metric)
WHERE mean_value > low AND mean_value < high AND code IS NOT NULL
