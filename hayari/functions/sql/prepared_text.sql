-- The cleaned form of `text`, or null if it fails the script test.
if({{has_hiragana}}, replace({{without_urls}}, 'ｗ', ''), NULL)
