SELECT topic, date_trunc('hour', broker_ts) AS hour_start, count(*) AS message_count,
    count(*) FILTER (msg_key IS NULL) AS null_keys,
    count(*) FILTER (NOT is_object) AS bad_payloads,
    count(*) FILTER (is_object AND event_us IS NULL) AS bad_times,
    count(*) FILTER (is_object AND temperature IS NULL) AS bad_temperatures,
    count(*) FILTER (is_object AND humidity IS NULL) AS bad_humidities,
    count(*) FILTER (is_object AND sensor_id IS NULL) AS no_sensor,
    max(octet_length(msg_value))::INT AS max_bytes
FROM (SELECT DISTINCT * FROM decoded_messages) GROUP BY ALL
