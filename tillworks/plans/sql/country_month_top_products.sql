-- uses: stored_sales
SELECT country, month, (row_number() OVER (
        PARTITION BY country, month ORDER BY sum(quantity) DESC, stock_code))::INT AS position,
    stock_code, sum(quantity)::BIGINT AS units, count(*) AS line_count
FROM stored_sales
WHERE country IS NOT NULL AND month IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
GROUP BY country, month, stock_code
QUALIFY position <= 10
