SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) AS rank, count(*) AS cnt,
    count(DISTINCT post_id) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM ({{noun_mentions}})
GROUP BY term
