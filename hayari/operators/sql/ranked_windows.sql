-- Every term of every window with its count and rank. Reads `mentions` (time, term).
SELECT width_minutes, window_end,
    row_number() OVER (PARTITION BY width_minutes, window_end ORDER BY cnt DESC, term)::INT AS rank,
    term, cnt
FROM (
    SELECT width_minutes, window_end, term, count(*) AS cnt
    FROM ({{windowed_mentions}})
    GROUP BY ALL
)
