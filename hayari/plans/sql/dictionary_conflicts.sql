WITH conflicts AS (
    SELECT surface, dict, segmentation, pos
    FROM ({{entries}})
    QUALIFY count(DISTINCT (segmentation, pos)) OVER (PARTITION BY surface) > 1
)
SELECT *, (SELECT count(DISTINCT post_id) FROM posts WHERE contains(text, surface)) AS posts
FROM conflicts
