SELECT reading_id, sensor_id, event_ts, make_timestamp(high_us) AS high_water,
    if((pane + 2) * 30000000 <= high_us - 10000000, 2, 1) AS windows_missed, high_us - event_us AS behind_micros
FROM unique_readings JOIN high_water_marks ON arrival_minute = date_trunc('minute', received_ts)
WHERE (pane + 1) * 30000000 <= high_us - 10000000
