WITH marked AS (
    SELECT term, time,
        time > lag(time) OVER (PARTITION BY term ORDER BY time) + INTERVAL 5 MINUTE AS follows_gap
    FROM ({{title_mentions}})
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY term ORDER BY time) AS burst
    FROM marked
)
SELECT term, min(time) AS first_at, max(time) AS last_at, count(*) AS cnt
FROM numbered
GROUP BY term, burst
HAVING last_at + INTERVAL 5 MINUTE < (SELECT max(received_at) FROM analyzed_posts)
