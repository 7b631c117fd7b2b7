-- The nouns of the Japanese analyzed posts that `job` (phrases) tracks.
SELECT * FROM ({{noun_mentions}})
SEMI JOIN (
    SELECT post_id, received_at
    FROM (SELECT *, (SELECT phrases FROM job) AS phrases FROM analyzed_posts)
    WHERE {{has_hiragana}} AND {{is_tracked}}
) USING (post_id, received_at)
