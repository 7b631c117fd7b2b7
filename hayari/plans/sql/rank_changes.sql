WITH lists AS ({{minute_lists}}),
listed AS ({{listed_terms}}),
earlier_lists AS (SELECT * REPLACE (window_end + INTERVAL 1 MINUTE AS window_end) FROM lists),
earlier AS (SELECT * REPLACE (window_end + INTERVAL 1 MINUTE AS window_end) FROM listed),
changes AS (
    SELECT sender_id, topic, window_end, term, earlier.rank AS old_rank, listed.rank AS new_rank
    FROM listed FULL JOIN earlier USING (sender_id, topic, window_end, term)
    WHERE earlier.rank IS DISTINCT FROM listed.rank
)
SELECT * FROM changes
SEMI JOIN lists USING (sender_id, topic, window_end)
SEMI JOIN earlier_lists USING (sender_id, topic, window_end)
