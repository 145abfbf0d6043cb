-- uses: ratings
SELECT stock_code, sum(rating)::BIGINT AS interactions,
    (row_number() OVER (ORDER BY sum(rating) DESC, stock_code) - 1)::INT AS item_idx
FROM ratings
GROUP BY stock_code
