WITH RECURSIVE links AS ({{alias_links}}),
walks AS (
    SELECT alias, [alias] AS passed, title AS reached FROM links
    UNION ALL
    SELECT walks.alias, list_append(passed, reached), links.title
    FROM walks JOIN links ON links.alias = reached
    WHERE NOT list_contains(passed, reached)
),
resolved AS (
    SELECT alias, list_position(passed, reached) AS loop_start,
        if(loop_start IS NULL, reached, list_min(passed[loop_start:])) AS final_title,
        if(loop_start IS NULL, len(passed), NULL)::INT AS hops
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY alias ORDER BY len(passed) DESC) = 1
),
counts AS (SELECT term AS alias, count(*) AS cnt FROM ({{title_mentions}}) GROUP BY term),
totals AS (
    SELECT final_title, sum(cnt)::BIGINT AS total
    FROM (
        SELECT final_title, alias FROM resolved UNION SELECT final_title, final_title FROM resolved
    )
    JOIN counts USING (alias)
    GROUP BY final_title
)
SELECT alias, final_title, hops, coalesce(cnt, 0) AS mentions, coalesce(total, 0) AS title_mentions
FROM resolved LEFT JOIN counts USING (alias) LEFT JOIN totals USING (final_title)
