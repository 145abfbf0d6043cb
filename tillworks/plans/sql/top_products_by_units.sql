SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, stock_code))::INT AS position, stock_code,
    sum(quantity)::BIGINT AS units, count(*) AS line_count
FROM sale_documents
WHERE stock_code IS NOT NULL AND quantity IS NOT NULL
GROUP BY stock_code
QUALIFY position <= 10
