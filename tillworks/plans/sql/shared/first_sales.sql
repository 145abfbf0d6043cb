SELECT stock_code, document_id, description, unit_price, country
FROM sale_documents
WHERE stock_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY document_id) = 1
