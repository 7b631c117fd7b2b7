WITH mentions AS ({{title_mentions}})
SELECT term, width_minutes, window_end, cnt AS peak_cnt, total_cnt
FROM ({{ranked_windows}})
JOIN (SELECT term, count(*) AS total_cnt FROM mentions GROUP BY term) USING (term)
QUALIFY row_number() OVER (PARTITION BY term, width_minutes ORDER BY cnt DESC, window_end) = 1
