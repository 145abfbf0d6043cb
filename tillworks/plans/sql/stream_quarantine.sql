-- uses: topic_lines
SELECT partition_id, msg_offset, msg_key, msg_value,
    CASE WHEN NOT well_formed THEN 'malformed'
        WHEN invoice_no || stock_code || description || quantity || invoice_date || unit_price
            || customer_id || country || total_amount IS NULL THEN 'missing_field'
        WHEN sold_at IS NULL THEN 'bad_date'
        WHEN quantity <= 0 OR unit_price <= 0 THEN 'not_positive'
        WHEN msg_key IS DISTINCT FROM invoice_no THEN 'wrong_key' END AS reason
FROM topic_lines
WHERE reason IS NOT NULL
