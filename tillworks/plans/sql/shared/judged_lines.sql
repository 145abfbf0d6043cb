SELECT *,
    coalesce(invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
        AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price::VARCHAR <> 'nan'
        AND customer_id IS NOT NULL AND country IS NOT NULL, false) AS complete,
    complete AND quantity > 0 AND unit_price > 0 AS clean,
    CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS sold_at
FROM invoice_lines
