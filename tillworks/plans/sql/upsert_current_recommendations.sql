-- uses: current_lists
SELECT customer_id, stock_code, position, recommendation_id, predicted_rating, stored_at
FROM current_lists
