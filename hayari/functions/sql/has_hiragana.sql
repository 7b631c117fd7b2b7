-- Whether `text` passes the script test.
coalesce(regexp_matches(text, '[\x{3040}-\x{309F}]'), false)
