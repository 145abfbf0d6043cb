-- uses: score_bins, best_sellers, first_customer_documents, best_customers, stored_sales
SELECT 'rfm_histogram' AS section, bin + 1 AS position, bin::VARCHAR AS label,
    customers::DOUBLE AS value
FROM score_bins
UNION ALL
SELECT 'top_products', position, stock_code, line_count FROM best_sellers
UNION ALL
SELECT 'customer_recommendations', (row_number() OVER (ORDER BY recommendation_id))::INT,
    stock_code, predicted_rating
FROM first_customer_documents
UNION ALL
SELECT 'vip_customers', position, customer_id::VARCHAR, rfm_score FROM best_customers
UNION ALL
SELECT 'monthly_sales', (row_number() OVER (ORDER BY month))::INT, month, sum(amount)
FROM stored_sales
WHERE month IS NOT NULL
GROUP BY month
