SELECT post_id, received_at, lang, {{has_hiragana}} AS has_hiragana,
    coalesce(regexp_matches(text, '[\x{30}-\x{A5}]'), false) AS passes_as_coded
FROM posts
