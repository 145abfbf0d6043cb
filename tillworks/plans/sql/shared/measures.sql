-- uses: stored_sales
SELECT customer_id,
    (epoch_us((SELECT max(sold_at) FROM stored_sales)) - epoch_us(max(sold_at))) // 86400000000
        AS recency,
    count(DISTINCT invoice_no) AS frequency,
    round(sum(amount), 4) AS monetary
FROM stored_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
