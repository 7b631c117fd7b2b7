WITH clock AS (SELECT received_at AS time, text FROM posts),
every_tick AS ({{finished_ticks}}),
first_season AS (
    WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'titles' AND status = 'ok'),
    ticks AS (SELECT * FROM every_tick WHERE window_end <= '2025-06-30 15:00:00+00')
    SELECT topic, window_end, value, 'titles' AS job FROM ({{job_messages}})
),
next_season AS (
    WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'next_season' AND status = 'ok'),
    ticks AS (SELECT * FROM every_tick WHERE window_end > '2025-06-30 15:00:00+00'),
    clock AS (SELECT received_at AS time, text FROM posts WHERE time >= '2025-06-30 15:00:00+00')
    SELECT topic, window_end, value, 'next_season' AS job FROM ({{job_messages}})
)
SELECT * FROM first_season UNION ALL SELECT * FROM next_season
