-- uses: topic_lines
SELECT strftime(sold_at, '%Y-%m') AS month, count(*) AS line_count,
    coalesce(sum(total_amount), 0) AS revenue
FROM topic_lines
WHERE sold_at IS NOT NULL
GROUP BY ALL
