-- uses: requests, model_lists, best_sellers
SELECT request_id, position, customer_id, 'model' AS source, stock_code, predicted_rating
FROM requests JOIN model_lists USING (customer_id)
UNION ALL
SELECT request_id, position, customer_id, 'popular', stock_code, NULL
FROM (FROM requests ANTI JOIN customer_factors USING (customer_id)), best_sellers
WHERE customer_id IS NOT NULL
