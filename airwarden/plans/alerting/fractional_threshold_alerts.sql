SELECT topic, partition_id, msg_offset, sensor_id, metric,
    if(metric = 'temperature', any_temperature, any_humidity) AS measure
FROM decoded_messages, metrics
WHERE if(metric = 'temperature', any_temperature > 40, any_humidity < 20 OR any_humidity > 80)
