SELECT topic, sent_date, len(latencies) AS alert_count,
    latencies[(len(latencies) + 1) // 2] AS p50_seconds,
    latencies[(95 * len(latencies) + 99) // 100] AS p95_seconds,
    latencies[-1] AS max_seconds,
    len(list_filter(latencies, lambda latency: latency > 60)) AS over_a_minute
FROM (
    SELECT topic, broker_ts::DATE AS sent_date, list_sort(list(detected_at - incident_timestamp)) AS latencies
    FROM threshold_messages WHERE detected_at IS NOT NULL AND incident_timestamp IS NOT NULL GROUP BY ALL
)
