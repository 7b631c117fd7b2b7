SELECT date_trunc('hour', received_at) AS hour_start, kind, count(*) AS line_count,
    (sum(withheld) FILTER (kind = 'limit'))::BIGINT AS withheld
FROM ({{parsed_feed}})
GROUP BY ALL
