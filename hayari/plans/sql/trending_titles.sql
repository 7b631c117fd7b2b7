WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'titles' AND status = 'ok'),
clock AS (SELECT received_at AS time, text FROM posts),
ticks AS ({{all_ticks}})
SELECT topic, window_end, value FROM ({{job_messages}})
