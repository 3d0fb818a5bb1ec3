SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
    t_avg, h_avg, code, message
FROM message_windows, bands
WHERE if(metric = 'temperature', t_avg, h_avg) > low AND if(metric = 'temperature', t_avg, h_avg) < high
