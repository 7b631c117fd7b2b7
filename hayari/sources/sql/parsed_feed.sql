-- Every line of the feed with its kind and its typed fields.
WITH fields AS (
    SELECT line_id, received_at, payload,
        json_extract(
            if(json_valid(payload), payload, NULL),
            ['$.id', '$.user.id', '$.reposted.id', '$.delete.status.id', '$.limit.track',
             '$.timestamp_ms', '$.lang', '$.text']) AS found,
        list_transform(found, lambda v:
            if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v ->> '$' AS BIGINT), NULL)) AS ints,
        list_transform(found, lambda v: if(json_type(v) = 'VARCHAR', v ->> '$', NULL)) AS strings
    FROM feed_lines
)
SELECT line_id, received_at, ints[1] AS post_id,
    if(regexp_full_match(strings[6], '[0-9]{1,13}'), epoch_ms(strings[6]::BIGINT), NULL)
        AT TIME ZONE 'UTC' AS ts,
    ints[2] AS user_id, ints[3] AS repost_of, strings[7] AS lang, strings[8] AS text,
    ints[4] AS deleted_id, ints[5] AS withheld,
    CASE
        WHEN trim(payload, ' ') = '' THEN 'keep_alive'
        WHEN post_id IS NOT NULL THEN 'status'
        WHEN deleted_id IS NOT NULL THEN 'deletion'
        WHEN withheld IS NOT NULL THEN 'limit'
        ELSE 'bad'
    END AS kind
FROM fields
