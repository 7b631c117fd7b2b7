SELECT post_id, received_at,
    replace({{without_urls}}, 'ｗ', '') AS cleaned,
    replace({{without_urls}}, '¥¥uff57', '') AS cleaned_as_coded,
    replace({{without_each_url}}, 'ｗ', '') AS cleaned_per_url
FROM posts
