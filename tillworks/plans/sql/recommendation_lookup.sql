-- uses: requests, displayed
SELECT request_id, recommendation_id,
    CASE WHEN customer_id IS NULL THEN 'invalid' WHEN recommendation_id IS NULL THEN 'none'
        ELSE 'ok' END AS status,
    customer_id, stock_code, description, unit_price, country, predicted_rating
FROM requests LEFT JOIN displayed USING (customer_id)
