-- Every two different terms of `mentions` (post_id, term) that share a post, in both directions.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS posts
    FROM (SELECT DISTINCT post_id, term FROM mentions)
)
SELECT a.term, a.posts, b.term AS partner, count(*) AS shared_posts,
    a.posts + b.posts - count(*) AS either_posts
FROM held a JOIN held b ON a.post_id = b.post_id AND a.term <> b.term
GROUP BY a.term, a.posts, b.term, b.posts
