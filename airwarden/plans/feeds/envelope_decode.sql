SELECT topic, partition_id, msg_offset, broker_ts, key_text, to_json(key_text)::VARCHAR AS key_json, body AS value_text
FROM (
    SELECT *, if(sent_key LIKE '"%"' AND json_valid(sent_key), try(sent_key ->> '$'), sent_key) AS key_text
    FROM (SELECT *, try(decode(msg_key)) AS sent_key FROM sensor_texts)
)
