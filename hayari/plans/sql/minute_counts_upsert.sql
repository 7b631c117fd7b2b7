SELECT date_trunc('minute', coalesce(ts, received_at)) + INTERVAL 1 MINUTE AS minute_end, term,
    count(*) AS cnt, max(received_at) AS last_received_at
FROM ({{dictionary_mentions}})
GROUP BY ALL
