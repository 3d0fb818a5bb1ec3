-- Common table expressions that every SQL definition may use. Times ending in _us are epoch microseconds.
metrics(metric) AS (VALUES ('temperature'), ('humidity')),

-- The tables with their instants as plain UTC timestamps, so that nothing depends on the connection's time zone.
utc_readings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts, make_timestamp(epoch_us(received_ts)) AS received_ts)
    FROM readings
),
utc_sensor_messages AS (SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts) FROM sensor_messages),
utc_alert_messages AS (SELECT * REPLACE (make_timestamp(epoch_us(broker_ts)) AS broker_ts) FROM alert_messages),
changes AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_ts)) AS changed_ts) FROM rule_changes),

sensor_texts AS (SELECT *, try(decode(msg_value)) AS body FROM utc_sensor_messages),
sensor_payloads AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS payload FROM sensor_texts
),
sensor_fields AS (
    SELECT * EXCLUDE (body, payload),
        payload IS NOT NULL AS is_object,
        coalesce(
            CASE WHEN json_type(payload, '$.id') LIKE '%INT' THEN try_cast(payload ->> '$.id' AS BIGINT) END,
            CASE WHEN json_type(payload, '$.sensor_id') LIKE '%INT' THEN try_cast(payload ->> '$.sensor_id' AS BIGINT) END
        ) AS sensor_id,
        CASE WHEN regexp_full_match(payload ->> '$.timestamp', '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(payload ->> '$.timestamp' AS DOUBLE) END AS epoch_seconds,
        CASE WHEN json_type(payload, '$.temperature') LIKE '%INT'
            THEN try_cast(payload ->> '$.temperature' AS INT) END AS temperature,
        CASE WHEN json_type(payload, '$.humidity') LIKE '%INT'
            THEN try_cast(payload ->> '$.humidity' AS INT) END AS humidity,
        CASE WHEN json_type(payload, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> '$.temperature' AS DOUBLE) END AS any_temperature,
        CASE WHEN json_type(payload, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> '$.humidity' AS DOUBLE) END AS any_humidity
    FROM sensor_payloads
),
decoded_messages AS (
    SELECT *, CASE WHEN epoch_seconds >= 0 AND epoch_seconds < 253402300800
        THEN floor(epoch_seconds)::BIGINT * 1000000 END AS event_us
    FROM sensor_fields
),
message_windows AS (
    SELECT (event_us // 30000000 - back) * 30000000 AS start_us, avg(temperature) AS t_avg, avg(humidity) AS h_avg
    FROM decoded_messages, (VALUES (0), (1)) AS slides(back)
    WHERE event_us IS NOT NULL
    GROUP BY ALL
),

alert_texts AS (SELECT DISTINCT *, try(decode(msg_value)) AS body FROM utc_alert_messages),
alert_payloads AS (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS payload FROM alert_texts),
threshold_messages AS (
    SELECT topic, partition_id, msg_offset, broker_ts, msg_key, metric,
        left(topic, -length('_' || metric || '_alert')) AS tenant,
        CASE WHEN json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> '$.timestamp' AS DOUBLE) END AS detected_at,
        CASE WHEN json_type(payload, '$.incident_timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(payload ->> '$.incident_timestamp' AS DOUBLE) END AS incident_timestamp,
        CASE WHEN json_type(payload, '$.' || metric) LIKE '%INT'
            THEN try_cast(payload ->> ('$.' || metric) AS INT) END AS measure
    FROM alert_payloads JOIN metrics ON ends_with(topic, '_' || metric || '_alert')
),

numbered_rules AS MATERIALIZED (SELECT *, row_number() OVER () AS rule_row FROM alert_rules),
bound_texts AS (
    SELECT rule_row, rule_id, code, message, metric,
        trim(if(metric = 'temperature', temperature_min, humidity_min), ' ') AS low,
        trim(if(metric = 'temperature', temperature_max, humidity_max), ' ') AS high
    FROM numbered_rules, metrics
),
bands AS (
    SELECT * REPLACE (try_cast(low AS DOUBLE) AS low, try_cast(high AS DOUBLE) AS high)
    FROM bound_texts
    WHERE regexp_full_match(low, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(high, '[+-]?[0-9]+(\.[0-9]+)?')
),
rule_lines AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (SELECT file_name, unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line FROM rule_files)
    WHERE line <> ''
),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY building_id, rule_no ORDER BY changed_ts DESC, change_id DESC) = 1
),

all_readings AS (
    SELECT *, epoch_us(event_ts) AS event_us, epoch_us(received_ts) AS received_us,
        floor(epoch_us(event_ts) / 30000000)::BIGINT AS pane,
        date_trunc('hour', event_ts) AS hour_start,
        event_ts::DATE AS event_date,
        coalesce(temperature > 40 OR humidity < 20 OR humidity > 80, false) AS is_breach
    FROM utc_readings
),
unique_readings AS (SELECT DISTINCT * FROM all_readings),
timed_readings AS (SELECT * FROM unique_readings WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL),
measures AS (
    SELECT *, if(metric = 'temperature', temperature, humidity) AS measure,
        CASE WHEN metric = 'temperature' AND temperature > 40 THEN 'hot'
            WHEN metric = 'humidity' AND humidity < 20 THEN 'dry'
            WHEN metric = 'humidity' AND humidity > 80 THEN 'wet' END AS kind
    FROM timed_readings, metrics
    WHERE measure IS NOT NULL
),
building_readings AS (SELECT * FROM timed_readings JOIN sensors USING (sensor_id) WHERE building_id IS NOT NULL),
sensor_hours AS (
    SELECT building_id, sensor_id, hour_start, avg(temperature) AS mean
    FROM building_readings WHERE temperature IS NOT NULL GROUP BY ALL
),
high_water_marks AS (
    SELECT arrival_minute,
        max(newest) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_us
    FROM (SELECT date_trunc('minute', received_ts) AS arrival_minute, max(event_us) AS newest FROM all_readings GROUP BY ALL)
),

-- Each reading, copies included, in each of its two sliding windows.
windowed_readings AS (
    SELECT *, (pane - back) * 30000000 AS start_us, make_timestamp(start_us) AS window_start
    FROM all_readings, (VALUES (0), (1)) AS slides(back)
    WHERE event_ts IS NOT NULL
),
pooled_means AS (
    SELECT window_start, metric, avg(if(metric = 'temperature', temperature, humidity)) AS mean_value,
        count(if(metric = 'temperature', temperature, humidity)) AS value_count
    FROM windowed_readings, metrics GROUP BY ALL
),
building_means AS (
    SELECT building_id, make_timestamp((pane - back) * 30000000) AS window_start, metric,
        avg(if(metric = 'temperature', temperature, humidity)) AS mean_value
    FROM building_readings, (VALUES (0), (1)) AS slides(back), metrics GROUP BY ALL
)
