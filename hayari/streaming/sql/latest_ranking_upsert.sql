WITH newest AS (
    SELECT message_id, sent_at
    FROM ({{read_messages}})
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY sender_id, topic ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT sender_id, topic, rank, term, cnt, sent_at
FROM ({{decode_messages}}) JOIN newest USING (message_id)
