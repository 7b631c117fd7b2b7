WITH jobs AS (SELECT * FROM ({{checked_settings}}) WHERE profile = 'dictionary' AND status = 'ok'),
clock AS (SELECT received_at AS time, text FROM posts),
texts AS (
    SELECT job, time, dict, row_number() OVER (ORDER BY job, time, text) AS row_id,
        {{prepared_text}} AS cleaned
    FROM (SELECT *, unnest((SELECT list(jobs) FROM jobs), max_depth := 2) FROM clock)
    WHERE {{is_tracked}}
),
mentions AS ({{matched_terms}}),
ranked AS (
    SELECT job, width_minutes, window_end, term || ':' || count(*) || ',' AS item,
        row_number() OVER (
            PARTITION BY job, width_minutes, window_end ORDER BY count(*) DESC, term) AS rank
    FROM ({{windowed_mentions}})
    GROUP BY job, width_minutes, window_end, term
),
windows AS (
    SELECT *, unnest((SELECT list(window_end) FROM ({{all_ticks}}))) AS window_end
    FROM (SELECT job, k, unnest([5, 60]) AS width_minutes FROM jobs)
)
SELECT job, if(width_minutes = 60, 'trends', 'trends.view') AS topic, window_end,
    coalesce(string_agg(item, '' ORDER BY rank) FILTER (rank <= k), '') AS value
FROM windows LEFT JOIN ranked USING (job, width_minutes, window_end)
GROUP BY ALL
