WITH mentions AS ({{dictionary_mentions}})
SELECT * FROM ({{ranked_windows}})
WHERE rank <= 10 AND window_end <= (SELECT max(received_at) FROM posts)
