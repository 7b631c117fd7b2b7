SELECT post_id, ts, user_id, text,
    min(received_at) OVER post AS first_received_at,
    max(received_at) OVER post AS last_received_at,
    count(*) OVER post AS deliveries
FROM ({{feed_ingest}})
WHERE post_id NOT IN (SELECT deleted_id FROM ({{parsed_feed}}) WHERE kind = 'deletion')
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, line_id) = 1
