SELECT customer_id, stock_code,
    list_dot_product(c.features::DOUBLE[], p.features::DOUBLE[]) AS predicted_rating
FROM customer_factors AS c, product_factors AS p
