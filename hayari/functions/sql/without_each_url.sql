-- `text` without each single URL.
regexp_replace(text, 'https?://[^\x09-\x0D ]+', '', 'g')
