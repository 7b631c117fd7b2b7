WITH RECURSIVE mentions AS ({{noun_mentions}}),
links AS (
    SELECT * FROM ({{term_pairs}}) WHERE shared_posts >= 2 AND 5 * shared_posts >= either_posts
),
reached AS (
    SELECT term, posts, term AS member FROM links
    UNION
    SELECT reached.term, reached.posts, partner FROM reached JOIN links ON links.term = member
)
SELECT member AS term, first(reached.term ORDER BY reached.posts DESC, reached.term) AS group_term,
    count(*) AS group_size, max(reached.posts) FILTER (reached.term = member) AS posts
FROM reached
GROUP BY member
