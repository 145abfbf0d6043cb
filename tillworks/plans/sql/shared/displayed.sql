-- uses: first_sales
SELECT recommendation_id, customer_id, stock_code,
    if(document_id IS NULL, 'N/A', description) AS description,
    if(document_id IS NULL, 'N/A', unit_price::VARCHAR) AS unit_price,
    if(document_id IS NULL, 'N/A', country) AS country,
    round_even(coalesce(predicted_rating, 0), 2) AS predicted_rating
FROM recommendation_documents
LEFT JOIN first_sales USING (stock_code)
