SELECT regexp_replace(topic, '_building_sensors$', '') || '_' || metric || '_alert' AS alert_topic,
    try(decode(msg_key)) AS msg_key, epoch_seconds AS incident_timestamp,
    if(metric = 'temperature', temperature, humidity) AS measure
FROM decoded_messages, metrics
WHERE if(metric = 'temperature', temperature > 40, humidity < 20 OR humidity > 80)
