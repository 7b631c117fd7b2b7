-- Whether `text` matches the keyword `phrases`.
(len(phrases) = 0 OR coalesce(list_bool_or(list_transform(phrases, lambda words:
    list_bool_and(list_transform(words, lambda word: contains(lower(text), word))))), false))
