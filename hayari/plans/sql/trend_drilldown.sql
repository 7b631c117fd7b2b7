WITH origins AS (
    SELECT date_trunc('hour', time) AS hour_start, term, coalesce(repost_of, post_id) AS origin,
        count(*) AS n, count(repost_of) AS reposted
    FROM ({{dictionary_mentions}})
    GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY sum(n) DESC, term)::INT AS rank,
    term, sum(n)::BIGINT AS cnt, sum(reposted)::BIGINT AS repost_cnt,
    first(origin ORDER BY n DESC, origin) AS origin_id, max(n) AS origin_cnt
FROM origins
GROUP BY hour_start, term
QUALIFY rank <= 10
