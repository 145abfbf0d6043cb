-- uses: split_lines
SELECT *,
    CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
        THEN try_cast(fields[4] AS INT) END AS quantity,
    CASE WHEN regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(fields[6] AS DOUBLE) END AS unit_price,
    try_cast(regexp_extract(fields[7], '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS customer_id
FROM split_lines
