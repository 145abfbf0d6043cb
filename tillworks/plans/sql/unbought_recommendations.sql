-- uses: predictions, ratings
SELECT customer_id, (row_number() OVER (
        PARTITION BY customer_id ORDER BY predicted_rating DESC, stock_code))::INT AS position,
    stock_code, predicted_rating
FROM predictions ANTI JOIN ratings USING (customer_id, stock_code)
QUALIFY position <= 10
