SELECT post_id, received_at, text FROM ({{tracked_posts}}) WHERE tracked
