-- The first valid message of each sender, topic and minute.
SELECT sender_id, topic, window_end, min(message_id) AS message_id
FROM ({{read_messages}})
WHERE is_valid
GROUP BY ALL
