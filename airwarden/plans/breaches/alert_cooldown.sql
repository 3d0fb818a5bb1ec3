WITH offences AS (
    SELECT *, row_number() OVER series AS place, count(*) OVER (PARTITION BY sensor_id, metric) AS total
    FROM measures WHERE kind IS NOT NULL
    WINDOW series AS (PARTITION BY sensor_id, metric ORDER BY event_ts, reading_id)
), chains AS (
    SELECT sensor_id, metric, list_reduce(
        list([event_us] ORDER BY place),
        lambda sent, next: if(next[1] >= sent[-1] + 600000000, sent || next, sent)
    ) AS sent_us
    FROM offences GROUP BY ALL
), notified AS (
    SELECT * FROM offences JOIN (SELECT sensor_id, metric, unnest(sent_us) AS event_us FROM chains)
        USING (sensor_id, metric, event_us)
    QUALIFY place = min(place) OVER (PARTITION BY sensor_id, metric, event_us)
)
SELECT reading_id, metric, sensor_id, event_ts, measure,
    coalesce(lead(place) OVER (PARTITION BY sensor_id, metric ORDER BY place), total + 1) - place - 1 AS suppressed_count
FROM notified
