SELECT line_id, received_at, post_id, ts, user_id, repost_of, lang, text
FROM ({{parsed_feed}})
WHERE kind = 'status'
