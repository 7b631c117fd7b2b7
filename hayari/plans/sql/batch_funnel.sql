WITH clock AS (SELECT *, received_at AS time FROM ({{tracked_posts}})),
texts AS (SELECT * FROM clock WHERE tracked),
yields AS (SELECT row_id, count(*) AS terms FROM ({{matched_terms}}) GROUP BY row_id)
SELECT window_end AS batch_end, count(time) AS received, count(*) FILTER (tracked) AS tracked,
    count(cleaned) FILTER (tracked) AS japanese, count(terms) AS with_terms,
    coalesce(sum(terms), 0)::BIGINT AS occurrences
FROM ({{all_ticks}})
LEFT JOIN clock ON window_end = date_trunc('minute', time) + INTERVAL 1 MINUTE
LEFT JOIN yields USING (row_id)
GROUP BY window_end
