WITH lines AS (
    SELECT *, string_split(line, ',') AS parts,
        if(len(parts) = 4 AND parts[1] <> '', parts, NULL) AS f
    FROM dictionary_lines
)
SELECT dict, line_no,
    CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN f IS NULL THEN 'malformed'
        WHEN line_no > min(line_no) OVER (PARTITION BY dict, f[1]) THEN 'repeat'
        ELSE 'entry'
    END AS status,
    f[1] AS surface, f[2] AS segmentation, f[3] AS reading, f[4] AS pos
FROM lines
