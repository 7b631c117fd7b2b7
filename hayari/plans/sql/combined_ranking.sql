WITH items AS (
    SELECT sender_id, topic, window_end, term, arg_min(cnt, rank) AS cnt
    FROM ({{decode_messages}})
    WHERE message_id IN (SELECT message_id FROM ({{minute_lists}}))
    GROUP BY ALL
),
lists AS (SELECT sender_id, topic, window_end, min(cnt) AS smallest FROM items GROUP BY ALL),
ranked AS (
    SELECT topic, window_end, term, sum(cnt) AS total, list(sender_id) AS holders,
        row_number() OVER (PARTITION BY topic, window_end ORDER BY sum(cnt) DESC, term) AS rank
    FROM items
    GROUP BY topic, window_end, term
)
SELECT topic, window_end, rank::INT AS rank, term, total::BIGINT AS cnt, len(holders) AS senders,
    (total + sum(if(sender_id IN holders, 0, smallest)))::BIGINT AS max_cnt
FROM ranked JOIN lists USING (topic, window_end)
WHERE rank <= 10
GROUP BY topic, window_end, rank, term, total, holders
