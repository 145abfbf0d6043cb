-- uses: ratings, customer_numbers, product_numbers
SELECT customer_id, stock_code, user_idx, item_idx, rating
FROM ratings JOIN customer_numbers USING (customer_id) JOIN product_numbers USING (stock_code)
