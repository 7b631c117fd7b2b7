WITH nouns AS ({{noun_mentions}})
SELECT 'dictionary' AS profile, term, count(*) AS cnt FROM nouns WHERE is_custom GROUP BY term
UNION ALL
SELECT 'nouns', term, count(*) FROM nouns WHERE NOT is_plain GROUP BY term
UNION ALL
SELECT 'nouns_with_english', term, count(*) FROM nouns GROUP BY term
