WITH ranked AS (
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, term)::INT AS rank,
        term, cnt, cnt / sum(cnt) OVER (PARTITION BY day) AS share
    FROM (
        SELECT time::DATE AS day, term, count(*) AS cnt FROM ({{dictionary_mentions}}) GROUP BY ALL
    )
)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.term = today.term AND yesterday.day = today.day - 1
WHERE today.rank <= 10
