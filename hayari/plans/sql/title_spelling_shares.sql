SELECT term, title, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY title)::BIGINT AS title_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY title) AS share
FROM (
    SELECT term, coalesce(title, term) AS title
    FROM ({{title_mentions}}) LEFT JOIN ({{alias_links}}) ON alias = term
)
GROUP BY term, title
