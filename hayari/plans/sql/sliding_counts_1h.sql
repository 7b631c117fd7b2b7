WITH mentions AS ({{dictionary_mentions}})
SELECT window_end, term, cnt FROM ({{ranked_windows}}) WHERE width_minutes = 60
