-- uses: topic_lines
SELECT partition_id, count(*) AS documents, count(DISTINCT msg_offset) AS distinct_offsets,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(total_amount), 0) AS total_amount
FROM topic_lines
GROUP BY ALL
