-- uses: ratings
SELECT customer_id, sum(rating)::BIGINT AS interactions,
    (row_number() OVER (ORDER BY sum(rating) DESC, customer_id::VARCHAR) - 1)::INT AS user_idx
FROM ratings
GROUP BY customer_id
