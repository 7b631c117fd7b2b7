-- The posts, prepared for the default dictionary.
SELECT *, row_number() OVER (ORDER BY post_id, received_at) AS row_id, 'season_2' AS dict,
    {{prepared_text}} AS cleaned
FROM posts
