WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'titles' AND status = 'ok'),
clock AS (SELECT *, received_at AS time FROM ({{tracked_posts}})),
ticks AS ({{all_ticks}}),
texts AS (
    SELECT row_id, time, (SELECT dict FROM job) AS dict,
        replace({{without_urls}}, '¥¥uff57', '') AS cleaned
    FROM clock
    WHERE tracked AND regexp_matches(text, '[\x{30}-\x{A5}]')
),
mentions AS ({{matched_terms}})
SELECT topic, window_end, value FROM ({{published_messages}})
