WITH mentions AS ({{noun_mentions}}),
hours AS (
    SELECT term, n, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, term) AS rank
    FROM (
        SELECT term, date_trunc('hour', time) AS hour_start, count(*) AS n
        FROM mentions
        GROUP BY ALL
    )
),
authors AS (
    SELECT term, max(n) AS most
    FROM (SELECT term, user_id, count(user_id) AS n FROM mentions GROUP BY ALL)
    GROUP BY term
)
SELECT term, count(*) FILTER (rank <= 10) AS hours_in_top, count(*) AS hours_present,
    sum(n)::BIGINT AS cnt, most / sum(n) AS top_author_share
FROM hours JOIN authors USING (term)
GROUP BY term, most
HAVING hours_in_top > 0
