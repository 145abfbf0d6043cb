-- uses: offered, stored_sales
WITH outcomes AS (
    SELECT run_day, customer_id, stock_code, sum(amount) FILTER (
        sold_at > offered_at AND sold_at <= offered_at + INTERVAL 720 HOUR) AS earned
    FROM offered LEFT JOIN stored_sales USING (customer_id, stock_code)
    GROUP BY ALL
)
SELECT run_day, count(*) AS offers, count(DISTINCT customer_id) AS customers,
    count(earned) AS converted_offers,
    count(DISTINCT customer_id) FILTER (earned IS NOT NULL) AS converted_customers,
    coalesce(sum(earned), 0) AS revenue
FROM outcomes
GROUP BY run_day
