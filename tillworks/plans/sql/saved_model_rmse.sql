-- uses: ratings
SELECT count(*) AS ratings,
    count(*) FILTER (c.features IS NULL) AS unknown_customer,
    count(c.features) FILTER (p.features IS NULL) AS unknown_product,
    count(c.features) FILTER (p.features IS NOT NULL) AS scored,
    sqrt(avg((rating - list_dot_product(c.features::DOUBLE[], p.features::DOUBLE[])) ^ 2)) AS rmse
FROM ratings
LEFT JOIN customer_factors AS c USING (customer_id)
LEFT JOIN product_factors AS p USING (stock_code)
