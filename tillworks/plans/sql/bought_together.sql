-- uses: basket_items, basket_pairs
WITH held AS (
    SELECT stock_code AS code, count(*) AS baskets FROM basket_items GROUP BY code
)
SELECT stock_code, (row_number() OVER (
        PARTITION BY stock_code ORDER BY together DESC, other_code))::INT AS position,
    other_code, together, together / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT invoice_no) FROM basket_items)) AS lift
FROM basket_pairs
JOIN held AS own ON own.code = stock_code
JOIN held AS other ON other.code = other_code
QUALIFY position <= 10
