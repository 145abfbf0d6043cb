-- uses: judged_lines
SELECT invoice_no, stock_code, description, quantity, sold_at AS invoice_date, unit_price,
    customer_id, country, quantity * unit_price AS total_amount
FROM judged_lines
WHERE clean
