SELECT (row_number() OVER (ORDER BY count(*) DESC, stock_code))::INT AS position,
    stock_code, count(*) AS line_count
FROM sale_documents
WHERE stock_code IS NOT NULL
GROUP BY stock_code
QUALIFY position <= 10
