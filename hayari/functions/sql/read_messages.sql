-- The different messages, each cut after its commas and marked as valid or not.
SELECT *, date_trunc('minute', sent_at) AS window_end,
    regexp_extract_all(value, '[^,]*,|[^,]+') AS pieces,
    value IS NOT NULL AND len(list_filter(pieces, lambda piece:
        NOT regexp_full_match(piece, '[^,]+:[0-9]{1,18},'))) = 0 AS is_valid
FROM (SELECT DISTINCT * FROM topic_messages)
