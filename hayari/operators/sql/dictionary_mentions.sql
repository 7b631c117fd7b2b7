-- One row per term of the default dictionary in each post, timed by arrival.
WITH texts AS ({{post_texts}})
SELECT *, received_at AS time FROM ({{matched_terms}})
