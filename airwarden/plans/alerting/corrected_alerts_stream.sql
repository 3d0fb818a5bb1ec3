SELECT DISTINCT make_timestamp(start_us) AS window_start, code, t_avg, h_avg
FROM message_windows JOIN bands
    ON if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
WHERE start_us + 70000000 <= (SELECT max(event_us) FROM decoded_messages WHERE event_us - epoch_us(broker_ts) <= 5000000)
