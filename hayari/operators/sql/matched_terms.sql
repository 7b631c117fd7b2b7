-- The rows of `texts` (row_id, dict, cleaned and any more), once for each term that they yield.
WITH pieces AS (
    SELECT row_id, dict, start, unnest(parts) AS term, generate_subscripts(parts, 1) AS part
    FROM (SELECT *, string_split(segmentation, ' ') AS parts FROM ({{entry_matches}}))
    WHERE pos = 'カスタム名詞'
)
SELECT texts.*, term,
    (row_number() OVER (PARTITION BY row_id, dict ORDER BY start, part) - 1)::INT AS seq
FROM pieces JOIN texts USING (row_id, dict)
WHERE length(term) >= 2 OR unicode(term) > 65535
