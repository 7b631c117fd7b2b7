WITH job AS (SELECT * FROM ({{checked_settings}}) WHERE job = 'titles' AND status = 'ok'),
clock AS (SELECT *, received_at AS time FROM ({{tracked_posts}})),
ticks AS ({{finished_ticks}}),
texts AS (SELECT row_id, time, cleaned, (SELECT dict FROM job) AS dict FROM clock WHERE tracked),
mentions AS (
    SELECT time, replace(coalesce(title, term), ',', '') AS term
    FROM ({{matched_terms}}) LEFT JOIN ({{alias_links}}) ON alias = term
)
{{published_messages}}
