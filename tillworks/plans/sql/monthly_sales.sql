-- uses: stored_sales
SELECT month, sum(amount) AS revenue FROM stored_sales WHERE month IS NOT NULL GROUP BY month
