-- uses: stored_sales, topic_lines
WITH all_sales AS (
    SELECT customer_id, invoice_no, sold_at, amount, false AS sent FROM stored_sales
    UNION ALL
    SELECT customer_id, invoice_no, sold_at, coalesce(total_amount, 0), true FROM topic_lines
)
SELECT customer_id,
    (epoch_us((SELECT max(sold_at) FROM all_sales)) - epoch_us(max(sold_at))) // 86400000000
        AS recency,
    count(DISTINCT invoice_no) AS frequency, round(sum(amount), 4) AS monetary,
    CASE WHEN bool_and(sent) THEN 'new' WHEN bool_or(sent) THEN 'updated' ELSE 'unchanged' END
        AS status
FROM all_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
