WITH texts AS (SELECT * REPLACE ('catalog' AS dict) FROM ({{post_texts}}))
SELECT term, count(*) AS cnt, count(DISTINCT post_id) AS posts,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({{matched_terms}})
GROUP BY term
