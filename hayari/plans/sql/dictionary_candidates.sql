SELECT term, count(DISTINCT user_id) AS authors, count(*) AS cnt, min(time) AS first_seen,
    if(contains(term, ','), NULL, concat_ws(',', term, term, term, 'カスタム名詞')) AS line
FROM ({{noun_mentions}})
WHERE term NOT IN (SELECT surface FROM lexicon UNION SELECT surface FROM ({{entries}}))
GROUP BY term
HAVING authors >= 2
