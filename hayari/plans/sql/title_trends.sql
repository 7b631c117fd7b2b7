WITH mentions AS (
    SELECT time, term, coalesce(title, term) AS title
    FROM ({{dictionary_mentions}}) LEFT JOIN ({{alias_links}}) ON alias = term
)
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, title)::INT AS rank,
    title, count(*) AS cnt, count(DISTINCT term) AS spellings
FROM ({{windowed_mentions}})
WHERE width_minutes = 60
GROUP BY window_end, title
QUALIFY rank <= 10
