SELECT date_trunc(if(is_past, 'hour', 'minute'), time) AS period_start, term,
    if(is_past, 60, 1) AS period_minutes, count(*) AS cnt
FROM (
    SELECT *, time::DATE < (SELECT max(received_at)::DATE FROM analyzed_posts) AS is_past
    FROM ({{noun_mentions}})
)
GROUP BY ALL
