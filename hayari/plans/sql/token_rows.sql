SELECT post_id, ts, received_at, (place - 1)::INT AS pos_in_post,
    token.surface, token.pos, token.features
FROM (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM analyzed_posts
)
