SELECT make_timestamp(start_us) AS window_start, t_avg, h_avg, code, message
FROM message_windows, bands
WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
    AND start_us + 70000000 <= (SELECT max(event_us) FROM decoded_messages)
