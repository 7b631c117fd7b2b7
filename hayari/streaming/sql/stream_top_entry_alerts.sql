WITH mentions AS ({{title_mentions}})
SELECT window_end, term, rank, cnt,
    lag(window_end) OVER (PARTITION BY term ORDER BY window_end) AS last_listed
FROM ({{ranked_windows}})
WHERE width_minutes = 60 AND rank <= 10
    AND window_end <= (SELECT max(received_at) FROM analyzed_posts)
QUALIFY last_listed IS DISTINCT FROM window_end - INTERVAL 1 MINUTE
