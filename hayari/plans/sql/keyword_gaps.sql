WITH texts AS ({{tracked_posts}})
SELECT term, count(*) AS cnt, count(*) FILTER (NOT tracked) AS missed, missed / cnt AS missed_share
FROM ({{matched_terms}})
GROUP BY term
