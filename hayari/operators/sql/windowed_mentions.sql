-- The rows of `mentions` (time and any more), once for each window of either width that holds them.
SELECT * EXCLUDE (step), date_trunc('minute', time) + to_minutes(step) AS window_end
FROM (
    SELECT *, unnest(generate_series(1, width_minutes)) AS step
    FROM (SELECT *, unnest([5, 60]) AS width_minutes FROM mentions)
)
