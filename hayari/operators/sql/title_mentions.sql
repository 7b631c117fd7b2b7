-- One row per long custom noun in the analyzed posts.
SELECT * FROM ({{tested_tokens}}) WHERE is_long AND is_custom
