WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'nouns_english'),
clock AS (SELECT received_at AS time FROM analyzed_posts),
ticks AS ({{finished_ticks}}),
mentions AS ({{tracked_nouns}})
{{published_messages}}
