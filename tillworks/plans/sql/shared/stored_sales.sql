SELECT *,
    CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\dT[\d:]{8}\.\d{3}(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(invoice_date AS TIMESTAMPTZ))) END AS sold_at,
    strftime(sold_at, '%Y-%m') AS month,
    CASE WHEN total_amount::VARCHAR <> 'nan' THEN total_amount ELSE 0 END AS amount
FROM sale_documents
