-- uses: judged_lines
SELECT * EXCLUDE (complete, clean, sold_at),
    CASE WHEN NOT complete THEN 'missing_value' WHEN quantity <= 0 THEN 'quantity_not_positive'
        ELSE 'price_not_positive' END AS reason,
    concat_ws(',',
        if(invoice_no IS NULL, 'invoice_no', NULL),
        if(stock_code IS NULL, 'stock_code', NULL),
        if(description IS NULL, 'description', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(invoice_date IS NULL, 'invoice_date', NULL),
        if(unit_price IS NULL OR unit_price::VARCHAR = 'nan', 'unit_price', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if(country IS NULL, 'country', NULL)) AS missing_columns
FROM judged_lines
WHERE NOT clean
