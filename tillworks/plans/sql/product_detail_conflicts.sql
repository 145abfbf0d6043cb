-- uses: first_sales
WITH named AS (
    SELECT stock_code, description AS usual_description,
        count(*) OVER (PARTITION BY stock_code) AS descriptions
    FROM sale_documents
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
), priced AS (
    SELECT stock_code, unit_price AS usual_price, count(*) OVER (PARTITION BY stock_code) AS prices
    FROM sale_documents
    WHERE unit_price::VARCHAR <> 'nan'
    GROUP BY stock_code, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, unit_price) = 1
)
SELECT stock_code, description AS shown_description, usual_description,
    nullif(unit_price::VARCHAR, 'nan')::DOUBLE AS shown_price, usual_price,
    coalesce(descriptions, 0) AS descriptions, coalesce(prices, 0) AS prices
FROM first_sales LEFT JOIN named USING (stock_code) LEFT JOIN priced USING (stock_code)
WHERE description IS DISTINCT FROM usual_description OR shown_price IS DISTINCT FROM usual_price
