-- The first well-formed line of each surface in each dictionary.
SELECT dict, line_no, f[1] AS surface, f[2] AS segmentation, f[3] AS reading, f[4] AS pos
FROM (SELECT *, string_split(line, ',') AS f FROM dictionary_lines)
WHERE len(f) = 4 AND f[1] <> ''
QUALIFY row_number() OVER (PARTITION BY dict, f[1] ORDER BY line_no) = 1
