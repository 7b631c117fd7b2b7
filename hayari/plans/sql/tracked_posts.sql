-- The posts, marked by whether the default job tracks them.
SELECT * EXCLUDE (phrases), {{is_tracked}} AS tracked
FROM (
    SELECT *,
        coalesce((SELECT phrases FROM ({{checked_settings}}) WHERE job = 'titles'), []) AS phrases
    FROM ({{post_texts}})
)
