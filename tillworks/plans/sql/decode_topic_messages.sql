-- uses: topic_lines
SELECT * EXCLUDE (logged_at, msg_key, msg_value, well_formed, sold_at), well_formed FROM topic_lines
