-- Both topics' messages. Reads `mentions` (time, term), `ticks` (window_end) and `job` (k).
SELECT if(width_minutes = 60, 'trends', 'trends.view') AS topic, window_end,
    coalesce(string_agg(term || ':' || cnt || ',', '' ORDER BY rank) FILTER (rank <= k), '')
        AS value,
    count(term) AS distinct_terms
FROM (SELECT window_end, (SELECT k FROM job) AS k, unnest([5, 60]) AS width_minutes FROM ticks)
LEFT JOIN ({{ranked_windows}}) USING (width_minutes, window_end)
WHERE k IS NOT NULL
GROUP BY ALL
