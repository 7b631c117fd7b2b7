WITH mentions AS ({{title_mentions}}),
scored AS (
    SELECT window_end, term, count(*) FILTER (width_minutes = 5) AS cnt_5m,
        count(*) FILTER (width_minutes = 60) AS cnt_1h,
        11 * cnt_5m / (cnt_1h - cnt_5m + 11) AS score
    FROM ({{windowed_mentions}})
    GROUP BY window_end, term
)
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY score DESC, term)::INT AS rank,
    term, cnt_5m, cnt_1h, score
FROM scored
WHERE cnt_5m > 0
QUALIFY rank <= 10
