SELECT try(decode(msg_key)) AS msg_key,
    '{' || concat_ws(',', '"temperature":' || temperature, '"humidity":' || humidity) || '}' AS msg_value
FROM decoded_messages
WHERE temperature IS NOT NULL OR humidity IS NOT NULL
