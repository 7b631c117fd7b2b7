-- Every place where an entry occurs. Reads `texts` (row_id, dict, cleaned).
WITH entries AS ({{entries}}),
sizes AS (SELECT DISTINCT dict, left(surface, 1) AS letter, length(surface) AS size FROM entries),
places AS (SELECT row_id, dict, cleaned, unnest(range(length(cleaned))) AS start FROM texts),
substrings AS (
    SELECT row_id, places.dict, start, size, substr(cleaned, start + 1, size) AS surface
    FROM places JOIN sizes ON places.dict = sizes.dict AND substr(cleaned, start + 1, 1) = letter
)
SELECT row_id, dict, start, start + size AS stop, surface, segmentation, pos
FROM substrings JOIN entries USING (dict, surface)
WHERE length(surface) = size
