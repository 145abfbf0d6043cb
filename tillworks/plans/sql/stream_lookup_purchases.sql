-- uses: requests, topic_lines
SELECT request_id, customer_id, min(sold_at) FILTER (
    sold_at > requested_at AND sold_at <= requested_at + INTERVAL 168 HOUR) AS first_purchase
FROM requests LEFT JOIN topic_lines USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
