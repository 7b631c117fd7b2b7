WITH texts AS (
    SELECT row_id, cleaned, received_at AS time,
        if(received_at < '2025-07-01 12:00:00+00', 'season_2', 'season_3') AS dict
    FROM ({{post_texts}})
),
mentions AS ({{matched_terms}})
SELECT window_end, rank, term, cnt FROM ({{ranked_windows}})
WHERE width_minutes = 60 AND rank <= 10 AND window_end <= (SELECT max(received_at) FROM posts)
