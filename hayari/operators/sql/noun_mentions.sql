-- One row per long custom, common or proper noun in the analyzed posts.
SELECT * FROM ({{tested_tokens}}) WHERE is_long AND (is_custom OR is_countable)
