-- uses: predictions
SELECT customer_id, (row_number() OVER (
        PARTITION BY customer_id ORDER BY predicted_rating DESC, stock_code))::INT AS position,
    stock_code, predicted_rating
FROM predictions
QUALIFY position <= 10
