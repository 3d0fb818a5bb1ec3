WITH middles AS (
    SELECT building_id, hour_start, list_sort(list(mean))[(count(*) + 1) // 2] AS middle
    FROM sensor_hours GROUP BY building_id, hour_start HAVING count(*) >= 3
)
SELECT sensor_id, hour_start::DATE AS event_date, building_id, count(*) AS hour_count,
    avg(abs(mean - middle)) AS mean_abs_gap, max(abs(mean - middle)) AS max_abs_gap,
    count(*) FILTER (mean > middle) AS hours_above, count(*) FILTER (mean < middle) AS hours_below
FROM sensor_hours JOIN middles USING (building_id, hour_start) GROUP BY ALL
