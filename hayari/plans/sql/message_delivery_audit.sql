SELECT sender_id, topic, count(*) AS messages,
    min(window_end) AS first_minute, max(window_end) AS last_minute,
    date_diff('minute', first_minute, last_minute) + 1 - count(DISTINCT window_end)
        AS missing_minutes,
    greatest(max(date_diff('minute', previous, window_end)) - 1, 0) AS longest_gap,
    count(*) - count(DISTINCT window_end) AS resent,
    count(*) FILTER (value = '') AS empty_messages,
    count(*) FILTER (NOT is_valid) AS invalid_messages
FROM (
    SELECT *, lag(window_end) OVER (PARTITION BY sender_id, topic ORDER BY window_end) AS previous
    FROM ({{read_messages}})
)
GROUP BY sender_id, topic
