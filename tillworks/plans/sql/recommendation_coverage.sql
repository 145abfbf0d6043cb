-- uses: offered
WITH catalogue AS (
    SELECT DISTINCT stock_code FROM sale_documents WHERE stock_code IS NOT NULL
), runs AS (
    SELECT run_day, count(*) AS offers FROM offered GROUP BY run_day
), spread AS (
    SELECT run_day, count(customer_id) AS x, count(*) OVER (PARTITION BY run_day) AS n,
        row_number() OVER (PARTITION BY run_day ORDER BY count(customer_id)) AS i
    FROM (FROM runs, catalogue) LEFT JOIN offered USING (run_day, stock_code)
    GROUP BY run_day, stock_code
)
SELECT run_day, offers, (offers - coalesce(sum(x), 0))::BIGINT AS unknown_offers,
    count(*) FILTER (x > 0) AS covered_products, covered_products / max(n) AS coverage,
    sum((2 * i - n - 1) * x) / nullif(max(n) * sum(x), 0) AS gini
FROM runs LEFT JOIN spread USING (run_day)
GROUP BY run_day, offers
