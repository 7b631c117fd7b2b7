WITH mentions AS ({{dictionary_mentions}}),
clock AS (SELECT received_at AS time FROM posts),
ranked AS ({{ranked_windows}})
SELECT width_minutes, window_end, 0 AS line_no,
    format('Popular topics in last {} ({} words):',
        if(width_minutes = 60, '60*60 seconds', 'short'), count(term)) AS line
FROM (SELECT *, unnest([5, 60]) AS width_minutes FROM ({{all_ticks}}))
LEFT JOIN ranked USING (width_minutes, window_end)
GROUP BY width_minutes, window_end
UNION ALL
SELECT width_minutes, window_end, rank, term || ' (' || cnt || ' tweets)'
FROM ranked SEMI JOIN ({{all_ticks}}) USING (window_end)
WHERE rank <= 10
