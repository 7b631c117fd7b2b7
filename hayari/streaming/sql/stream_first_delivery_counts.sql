WITH texts AS (
    SELECT *, received_at AS time
    FROM ({{post_texts}})
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
mentions AS ({{matched_terms}})
SELECT window_end, term, cnt FROM ({{ranked_windows}})
WHERE width_minutes = 5 AND window_end <= (SELECT max(received_at) FROM posts)
