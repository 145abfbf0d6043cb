-- uses: ratings
WITH popularity AS (
    SELECT stock_code, count(*) AS buyers FROM ratings GROUP BY stock_code
), newcomers AS (
    SELECT DISTINCT customer_id FROM ratings ANTI JOIN customer_factors USING (customer_id)
)
SELECT customer_id, (row_number() OVER (
        PARTITION BY customer_id ORDER BY buyers DESC, stock_code))::INT AS position,
    stock_code, buyers
FROM (FROM newcomers, popularity) ANTI JOIN ratings USING (customer_id, stock_code)
QUALIFY position <= 10
