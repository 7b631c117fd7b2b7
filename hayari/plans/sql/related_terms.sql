WITH mentions AS ({{title_mentions}})
SELECT term,
    row_number() OVER (
        PARTITION BY term ORDER BY shared_posts / either_posts DESC, partner)::INT AS rank,
    partner AS related, shared_posts, shared_posts / either_posts AS similarity
FROM ({{term_pairs}})
QUALIFY rank <= 10
