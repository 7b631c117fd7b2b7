-- The best rank of each term in each minute's list.
SELECT sender_id, topic, window_end, term, min(rank) AS rank
FROM ({{decode_messages}})
WHERE message_id IN (SELECT message_id FROM ({{minute_lists}}))
GROUP BY ALL
