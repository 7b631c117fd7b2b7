WITH clock AS (SELECT received_at AS time FROM analyzed_posts),
counts AS (
    SELECT to_timestamp(60 * tick) AS window_end, term, count(*) AS cnt
    FROM (
        SELECT term, epoch_us(time) // 60000000 + unnest(generate_series(1, 24 * 60)) AS tick
        FROM ({{title_mentions}})
    )
    GROUP BY tick, term
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, term)::INT AS rank,
    term, cnt
FROM counts JOIN ({{all_ticks}}) USING (window_end)
QUALIFY rank <= 10
