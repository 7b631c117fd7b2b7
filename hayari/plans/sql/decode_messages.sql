SELECT message_id, rank::INT AS rank, sender_id, topic, window_end,
    regexp_replace(piece, ':[0-9]+,$', '') AS term,
    regexp_extract(piece, '([0-9]+),$', 1)::BIGINT AS cnt
FROM (
    SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS rank
    FROM ({{read_messages}})
    WHERE is_valid
)
