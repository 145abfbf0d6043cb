-- uses: topic_lines
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country, total_amount
FROM topic_lines
EXCEPT SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
