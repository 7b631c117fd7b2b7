SELECT term, count(*) AS cnt, min(time) AS first_seen, max(time) AS last_seen
FROM ({{noun_mentions}})
GROUP BY term
