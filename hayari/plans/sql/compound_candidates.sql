WITH nouns AS (
    SELECT row_id, post_id, place, term, count(*) OVER (PARTITION BY term) AS total
    FROM ({{tested_tokens}})
    WHERE is_noun AND term IS NOT NULL
)
SELECT a.term AS first_word, b.term AS second_word, count(DISTINCT a.post_id) AS posts,
    count(*) AS cnt, 2 * count(*) / (a.total + b.total) AS cohesion
FROM nouns a JOIN nouns b ON a.row_id = b.row_id AND a.place + 1 = b.place
GROUP BY a.term, b.term, a.total, b.total
HAVING posts >= 2
