WITH alerting AS (
    SELECT DISTINCT building_id, code, window_start
    FROM building_means JOIN bands USING (metric) WHERE mean_value > low AND mean_value < high AND code IS NOT NULL
), flagged AS (
    SELECT *, window_start > lag(window_start) OVER (PARTITION BY building_id, code ORDER BY window_start)
        + INTERVAL 30 MINUTES AS is_new
    FROM alerting
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY building_id, code ORDER BY window_start) AS episode FROM flagged
)
SELECT building_id, code, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 60 SECONDS AS episode_end, count(*) AS window_count
FROM numbered GROUP BY building_id, code, episode
