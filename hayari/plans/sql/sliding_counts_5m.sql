WITH mentions AS ({{noun_mentions}})
SELECT window_end, term, cnt FROM ({{ranked_windows}}) WHERE width_minutes = 5
