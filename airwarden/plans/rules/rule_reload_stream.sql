WITH used AS (
    SELECT * FROM (SELECT DISTINCT received_ts::DATE AS batch_date FROM utc_readings), changes
    WHERE changed_ts <= batch_date
    QUALIFY row_number() OVER (PARTITION BY batch_date, building_id, rule_no ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT reading_id, rule_no, metric, batch_date, building_id,
    if(metric = 'temperature', temperature, humidity) AS measure, change_id, code
FROM (SELECT *, received_ts::DATE AS batch_date FROM unique_readings JOIN sensors USING (sensor_id))
JOIN used USING (building_id, batch_date) CROSS JOIN metrics
WHERE NOT is_deleted
    AND measure > if(metric = 'temperature', temperature_min, humidity_min)
    AND measure < if(metric = 'temperature', temperature_max, humidity_max)
