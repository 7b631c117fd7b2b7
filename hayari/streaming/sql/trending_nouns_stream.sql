WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'nouns'),
clock AS (SELECT received_at AS time FROM analyzed_posts),
ticks AS ({{finished_ticks}}),
mentions AS (SELECT * FROM ({{tracked_nouns}}) WHERE NOT is_plain)
{{published_messages}}
