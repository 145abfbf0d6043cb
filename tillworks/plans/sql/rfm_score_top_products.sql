-- uses: scores
SELECT rfm_score, (row_number() OVER (
        PARTITION BY rfm_score ORDER BY count(*) DESC, stock_code))::INT AS position,
    stock_code, count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM sale_documents JOIN scores USING (customer_id)
WHERE stock_code IS NOT NULL
GROUP BY rfm_score, stock_code
QUALIFY position <= 10
