WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
        THEN msg_value END AS payload
    FROM topic_messages
)
SELECT partition_id, msg_offset, logged_at, msg_key, msg_value, payload IS NOT NULL AS well_formed,
    payload ->> '$.InvoiceNo' AS invoice_no,
    payload ->> '$.StockCode' AS stock_code,
    payload ->> '$.Description' AS description,
    CASE WHEN json_type(payload, '$.Quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> '$.Quantity' AS BIGINT) END AS quantity,
    payload ->> '$.InvoiceDate' AS invoice_date,
    CASE WHEN json_type(payload, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(payload ->> '$.UnitPrice' AS DOUBLE) END AS unit_price,
    try_cast(regexp_extract(payload ->> '$.CustomerID', '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)
        AS customer_id,
    payload ->> '$.Country' AS country,
    CASE WHEN json_type(payload, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(payload ->> '$.TotalAmount' AS DOUBLE) END AS total_amount,
    CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\dT[\d:]{8}\.\d{3}(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(invoice_date AS TIMESTAMPTZ))) END AS sold_at
FROM parsed
