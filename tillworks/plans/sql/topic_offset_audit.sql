SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
    lag(logged_at) OVER in_order AS logged_before, logged_at AS logged_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
