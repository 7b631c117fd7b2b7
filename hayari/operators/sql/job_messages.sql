-- The messages of the dictionary program. Reads `clock` (time, text), `ticks` and `job`.
WITH texts AS (
    SELECT time, dict, row_number() OVER (ORDER BY time, text) AS row_id,
        {{prepared_text}} AS cleaned
    FROM (SELECT *, (SELECT dict FROM job) AS dict, (SELECT phrases FROM job) AS phrases FROM clock)
    WHERE {{is_tracked}}
),
mentions AS ({{matched_terms}})
{{published_messages}}
