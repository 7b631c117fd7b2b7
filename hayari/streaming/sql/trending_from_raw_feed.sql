WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'titles' AND status = 'ok'),
clock AS (
    SELECT received_at AS time, if(kind = 'status', text, NULL) AS text FROM ({{parsed_feed}})
),
ticks AS ({{finished_ticks}})
SELECT topic, window_end, value FROM ({{job_messages}})
