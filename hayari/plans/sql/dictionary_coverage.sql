WITH texts AS (
    SELECT * EXCLUDE (dict), received_at::DATE AS day,
        unnest((SELECT list(DISTINCT dict) FROM dictionary_lines)) AS dict
    FROM ({{post_texts}})
),
days AS (SELECT dict, day, count(cleaned) AS japanese FROM texts GROUP BY ALL)
SELECT dict, day, japanese, count(DISTINCT row_id) AS with_terms, count(term) AS occurrences,
    count(DISTINCT term) AS distinct_terms
FROM days LEFT JOIN ({{matched_terms}}) USING (dict, day)
GROUP BY ALL
