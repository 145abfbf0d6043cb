SELECT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at,
    try_cast(regexp_extract(customer_text, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS customer_id
FROM lookup_requests
