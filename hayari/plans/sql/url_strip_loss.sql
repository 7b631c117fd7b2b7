WITH texts AS (
    SELECT * REPLACE (replace({{without_each_url}}, 'ｗ', '') AS cleaned)
    FROM ({{post_texts}})
    WHERE cleaned IS NOT NULL
),
per_url AS (SELECT term, count(*) AS cnt FROM ({{matched_terms}}) GROUP BY term),
greedy AS (SELECT term, count(*) AS cnt FROM ({{dictionary_mentions}}) GROUP BY term)
SELECT term, coalesce(greedy.cnt, 0) AS cnt_greedy, coalesce(per_url.cnt, 0) AS cnt_per_url,
    cnt_per_url - cnt_greedy AS lost
FROM greedy FULL JOIN per_url USING (term)
