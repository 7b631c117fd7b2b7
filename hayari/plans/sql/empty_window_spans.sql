WITH mentions AS ({{dictionary_mentions}}),
clock AS (SELECT received_at AS time FROM posts),
empty_ticks AS (
    SELECT *, window_end - to_minutes(
        row_number() OVER (PARTITION BY width_minutes ORDER BY window_end)) AS run
    FROM (SELECT *, unnest([5, 60]) AS width_minutes FROM ({{all_ticks}}))
    ANTI JOIN ({{windowed_mentions}}) USING (width_minutes, window_end)
)
SELECT width_minutes, min(window_end) AS first_tick, max(window_end) AS last_tick, count(*) AS ticks
FROM empty_ticks
GROUP BY width_minutes, run
