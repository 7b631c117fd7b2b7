WITH texts AS ({{post_texts}}),
contained AS (SELECT DISTINCT row_id, surface FROM ({{entry_hits}})),
matched AS (SELECT row_id, surface, count(*) AS n FROM ({{entry_matches}}) GROUP BY ALL)
SELECT surface, pos, coalesce(sum(n), 0)::BIGINT AS matches, count(n) AS rows_matched,
    count(row_id) - count(n) AS rows_hidden, max(received_at) FILTER (n > 0) AS last_matched
FROM (SELECT surface, pos FROM ({{entries}}) WHERE dict = 'season_2')
LEFT JOIN contained USING (surface)
LEFT JOIN matched USING (row_id, surface)
LEFT JOIN texts USING (row_id)
GROUP BY surface, pos
