-- uses: scores
SELECT (row_number() OVER (ORDER BY rfm_score DESC, customer_id))::INT AS position,
    customer_id, rfm_score
FROM scores
QUALIFY position <= 10
