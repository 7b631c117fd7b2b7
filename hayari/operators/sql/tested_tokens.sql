-- One row per token of the analyzed posts, with the outcome of each test on it.
SELECT * EXCLUDE (token), token.surface AS term, received_at AS time,
    length(term) >= 2 OR unicode(term) > 65535 AS is_long,
    token.pos = 'カスタム名詞' AS is_custom,
    token.features[1] = '名詞' AS is_noun,
    is_noun AND token.features[2] IN ('一般', '固有名詞') AS is_countable,
    regexp_full_match(term, '[a-zA-Z]+|[0-9]+') AS is_plain
FROM (
    SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT *, row_number() OVER (ORDER BY post_id, received_at) AS row_id FROM analyzed_posts)
)
