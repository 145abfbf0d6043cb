-- uses: ratings
WITH bought AS (
    SELECT customer_id, stock_code, count(*) OVER (PARTITION BY stock_code) AS buyers FROM ratings
), compared AS (
    SELECT a.stock_code, b.stock_code AS neighbour,
        count(*) / sqrt(a.buyers * b.buyers) AS similarity
    FROM bought AS a
    JOIN bought AS b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.buyers, b.buyers
), nearest AS (
    SELECT * FROM compared
    QUALIFY row_number() OVER (
        PARTITION BY stock_code ORDER BY round(similarity, 9) DESC, neighbour) <= 20
), candidates AS (
    SELECT customer_id, neighbour AS stock_code, sum(similarity) AS score
    FROM bought JOIN nearest USING (stock_code)
    GROUP BY customer_id, neighbour
)
SELECT customer_id, (row_number() OVER (
        PARTITION BY customer_id ORDER BY round(score, 9) DESC, stock_code))::INT AS position,
    stock_code, score
FROM candidates ANTI JOIN bought USING (customer_id, stock_code)
QUALIFY position <= 10
