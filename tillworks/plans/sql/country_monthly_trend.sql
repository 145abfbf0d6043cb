-- uses: stored_sales
WITH sold AS (
    SELECT country, date_trunc('month', sold_at) AS first_day, sum(amount) AS amount
    FROM stored_sales
    WHERE country IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT country, unnest(generate_series(
        min(first_day), (SELECT max(first_day) FROM sold), INTERVAL 1 MONTH)) AS first_day
    FROM sold
    GROUP BY country
)
SELECT country, strftime(first_day, '%Y-%m') AS month, coalesce(amount, 0) AS revenue,
    sum(revenue) OVER history AS revenue_to_date,
    revenue / nullif(lag(revenue, 1) OVER history, 0) AS month_ratio,
    revenue / nullif(lag(revenue, 12) OVER history, 0) AS year_ratio
FROM calendar LEFT JOIN sold USING (country, first_day)
WINDOW history AS (PARTITION BY country ORDER BY first_day)
