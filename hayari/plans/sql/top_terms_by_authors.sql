WITH mentions AS ({{dictionary_mentions}}),
counts AS (
    SELECT window_end, term, count(DISTINCT user_id) AS authors, count(DISTINCT post_id) AS posts,
        count(*) AS cnt
    FROM ({{windowed_mentions}})
    WHERE width_minutes = 60
    GROUP BY ALL
)
SELECT window_end,
    row_number() OVER (
        PARTITION BY window_end ORDER BY authors DESC, posts DESC, term)::INT AS rank,
    term, authors, posts, cnt
FROM counts
QUALIFY rank <= 10
