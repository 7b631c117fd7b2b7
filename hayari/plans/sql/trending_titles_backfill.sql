WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'titles' AND status = 'ok'),
clock AS (
    SELECT coalesce(ts, received_at) AS time, text
    FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
ticks AS ({{all_ticks}})
SELECT topic, window_end, value, window_end::DATE AS day FROM ({{job_messages}})
