-- uses: stored_sales
SELECT min(document_id) AS document_id, invoice_no, stock_code, description, quantity, invoice_date,
    unit_price, customer_id, country, total_amount, count(*) AS copies,
    coalesce(month, 'unknown') AS month
FROM stored_sales
WHERE coalesce(invoice_no, stock_code, description, invoice_date, country) IS NOT NULL
    OR coalesce(quantity, unit_price, customer_id, total_amount) IS NOT NULL
GROUP BY ALL
