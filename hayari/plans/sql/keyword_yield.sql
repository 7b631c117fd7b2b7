WITH jobs AS (SELECT job, list_distinct(phrases) AS phrases FROM ({{checked_settings}})),
per_job AS (
    SELECT job, list_filter(phrases, lambda words:
        list_bool_and(list_transform(words, lambda word: contains(lowered, word)))) AS found
    FROM (
        SELECT lower(text) AS lowered, unnest((SELECT list(jobs) FROM jobs), max_depth := 2)
        FROM posts
    )
),
matches AS (SELECT job, unnest(found) AS words, len(found) AS rivals FROM per_job)
SELECT job, array_to_string(words, ' ') AS phrase, count(rivals) AS matched,
    count(*) FILTER (rivals = 1) AS matched_alone
FROM (SELECT job, unnest(phrases) AS words FROM jobs) LEFT JOIN matches USING (job, words)
GROUP BY ALL
