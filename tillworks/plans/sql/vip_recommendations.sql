-- uses: best_customers, current_lists, first_sales
SELECT customer_id, current_lists.position, rfm_score, stock_code,
    if(document_id IS NULL, 'N/A', description) AS description, predicted_rating
FROM best_customers JOIN current_lists USING (customer_id) LEFT JOIN first_sales USING (stock_code)
