WITH texts AS ({{post_texts}})
SELECT post_id, received_at, start::INT AS char_offset, surface, pos
FROM ({{entry_matches}}) JOIN texts USING (row_id)
