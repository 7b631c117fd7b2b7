WITH mentions AS ({{noun_mentions}})
SELECT * FROM ({{ranked_windows}}) WHERE rank <= 10
