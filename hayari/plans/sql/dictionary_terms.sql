SELECT post_id, ts, received_at, seq, term FROM ({{dictionary_mentions}})
