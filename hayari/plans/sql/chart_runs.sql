SELECT sender_id, topic, term, min(window_end) AS first_minute, max(window_end) AS last_minute,
    count(*) AS minutes, min(rank) AS best_rank, count(*) FILTER (rank = 1) AS minutes_at_top
FROM (
    SELECT *, window_end - to_minutes(
        row_number() OVER (PARTITION BY sender_id, topic, term ORDER BY window_end)) AS run
    FROM ({{listed_terms}})
)
GROUP BY sender_id, topic, term, run
