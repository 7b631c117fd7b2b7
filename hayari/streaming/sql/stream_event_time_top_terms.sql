WITH mentions AS (
    SELECT least(ts, received_at) AS time, term
    FROM ({{title_mentions}})
    WHERE received_at <= least(ts, received_at) + INTERVAL 10 MINUTE
)
SELECT window_end, rank, term, cnt FROM ({{ranked_windows}})
WHERE width_minutes = 60 AND rank <= 10
    AND window_end + INTERVAL 10 MINUTE <= (SELECT max(least(ts, received_at)) FROM analyzed_posts)
