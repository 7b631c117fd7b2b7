WITH mentions AS ({{noun_mentions}}),
clock AS (SELECT received_at AS time FROM analyzed_posts)
SELECT width_minutes, window_end, count(DISTINCT term) AS distinct_terms, count(term) AS occurrences
FROM (SELECT *, unnest([5, 60]) AS width_minutes FROM ({{all_ticks}}))
LEFT JOIN ({{windowed_mentions}}) USING (width_minutes, window_end)
GROUP BY ALL
