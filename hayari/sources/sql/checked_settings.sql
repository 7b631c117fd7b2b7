-- Each job's settings with its list length, its keyword phrases and its first fault.
SELECT job, profile, dict,
    if(regexp_full_match(take_rank_num, '[+-]?[0-9]+'), try_cast(take_rank_num AS INT), NULL) AS k,
    list_filter(
        list_transform(
            string_split(lower(coalesce(search_keywords, '')), ','),
            lambda phrase: list_filter(string_split(phrase, ' '), lambda word: word <> '')),
        lambda words: len(words) > 0) AS phrases,
    CASE
        WHEN coalesce(profile, '') NOT IN ('dictionary', 'nouns', 'nouns_with_english')
            THEN 'bad_profile'
        WHEN k IS NULL THEN 'bad_rank'
        WHEN dict IS NULL OR dict NOT IN (SELECT dict FROM dictionary_lines)
            THEN 'missing_dictionary'
        ELSE 'ok'
    END AS status
FROM job_settings
