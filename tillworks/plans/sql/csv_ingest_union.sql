-- uses: typed_lines
SELECT fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description, quantity,
    fields[5] AS invoice_date, unit_price, customer_id, fields[8] AS country, export_name
FROM typed_lines
WHERE line_no <> 1 AND NOT blank
