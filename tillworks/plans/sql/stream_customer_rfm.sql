-- uses: topic_lines
SELECT customer_id, max(sold_at) AS last_purchase,
    (epoch_us((SELECT max(sold_at) FROM topic_lines)) - epoch_us(max(sold_at))) // 86400000000
        AS recency,
    count(DISTINCT invoice_no) AS frequency, round(coalesce(sum(total_amount), 0), 4) AS monetary
FROM topic_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
