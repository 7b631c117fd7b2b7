-- `text` without the stretch from each line's first URL to its last slash.
regexp_replace(text, 'https*://[^\n\r\x{85}\x{2028}\x{2029}]*/', '', 'g')
